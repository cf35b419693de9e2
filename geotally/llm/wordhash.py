"""Hashes of words and of runs of words, computed on whole arrays.

A document's text is a byte string. Words are maximal runs of bytes other
than ASCII white space, as ``bytes.split()`` gives them. A word's hash, and the
hash of any run of words, is the difference of two running sums of a
polynomial modulo 2**64, so thousands of overlapping runs cost a few array
operations. Different words or runs get equal hashes with a chance of about
2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a one-to-one function)."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, _U)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class RunHashes:
    """Hashes of runs ``values[start:end]`` of an array of numbers."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _POWERS.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, _U)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def get(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all runs of ``width`` values, in order."""
        n = max(len(self._sums) - width, 0)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class Words:
    """The words of some documents, in order: document index, hash and bytes range of each."""

    counts: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def offsets(self) -> np.ndarray:
        """Index of each document's first word, and the number of words."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def words_of(texts: list[bytes]) -> Words:
    """Words of each text; ``start`` and ``end`` count bytes in ``b"\\n".join(texts)``."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    spaces = np.flatnonzero(_SPACE[data])
    start, end = np.concatenate([[0], spaces[:-1] + 1]), spaces
    full = end > start
    start, end = start[full], end[full]
    limits = np.cumsum([len(t) + 1 for t in texts])
    doc = np.searchsorted(limits, start, side="right")
    hashes = RunHashes(_BYTE_VALUES[data]).get(start, end)
    return Words(np.bincount(doc, minlength=len(texts)), doc, hashes, start, end)


def chunks(texts: Iterable[bytes | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into lists of about ``size`` bytes, each with its first index; a null is empty."""
    first, part, total = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if part and total + len(text) > size:
            yield first, part
            first, part, total = i, [], 0
        part.append(text)
        total += len(text)
    if part:
        yield first, part


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """Winnowing: for each window of gram hashes, the position of its smallest; ties take the rightmost.

    Equal windows choose equal positions relative to their start. Hashes are
    compared by their upper 38 bits; the lower bits hold the position.
    """
    n = len(grams) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    last = _U((1 << 26) - 1)
    if len(grams) > int(last):
        raise ValueError("a text has more than 67 million grams")
    keys = (grams & ~last) | (last - np.arange(len(grams), dtype=_U))
    span = 1
    while 2 * span <= window:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < window:
        keys = np.minimum(keys[: n], keys[window - span : window - span + n])
    return (last - (keys[:n] & last)).astype(np.int64)
