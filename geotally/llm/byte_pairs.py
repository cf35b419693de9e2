"""Byte-level byte-pair encoding of texts, and decoding.

A text is split into pieces by a pattern. The bytes of a piece are merged pair
by pair: always the neighbours that form the token of the lowest rank, the
leftmost of equals. A segment tree over the byte positions of a piece keeps
that pair at its root: a leaf holds the rank of the pair that starts there, and
each node the smaller of its two. A merge changes three leaves, those of the
merged token and of its live neighbours, and the nodes above them.

The new pieces of a batch are encoded together: numpy holds one tree for each
piece and makes the next merge of all of them at once.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from geotally.llm.columns import BatchFunction, texts_of, with_computed
from geotally.llm.wordhash import chunks

# Splits a text into contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that a Python worker remembers at most.
CACHED_PIECES = 150_000
# Bytes of the trees that are worked on together.
TREE_BYTES = 1 << 24
# Rows worked on together.
BATCH_BYTES = 1 << 22
_NEVER = np.iinfo(np.int64).max


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a rank file: a token in base 64, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class BytePairs:
    """Tokens as bytes, whose rank is both their id and their priority in merges."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        missing = 256 - sum(bytes([b]) in ranks for b in range(256))
        if missing:
            raise ValueError(f"the ranks lack {missing} of the 256 single bytes")
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._none = max(ranks.values()) + 1  # stands where a piece has no token
        self._single = np.array([ranks[bytes([b])] for b in range(256)])
        merges = {
            ranks[token[:i]] * (self._none + 1) + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._pairs = np.array(sorted(merges), np.int64)
        self._merged = np.array([merges[p] for p in self._pairs.tolist()], np.int64)
        self._codes: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of tokens forms, or ``_NEVER``."""
        if not len(self._pairs):
            return np.full(left.shape, _NEVER)
        pair = left * (self._none + 1) + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._merged[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece as little-endian 32-bit numbers."""
        found = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        # The last leaf stays free: it stands for "no neighbour".
        levels = np.ceil(np.log2(sizes + 1)).astype(int)
        for level in np.unique(levels[sizes > 0]).tolist():
            members = np.flatnonzero((levels == level) & (sizes > 0))
            together = max(TREE_BYTES >> (level + 4), 1)
            for i in range(0, len(members), together):
                some = members[i : i + together]
                tokens = self._merge_together([pieces[j] for j in some.tolist()], sizes[some], level)
                left = tokens < self._none
                data, ends = tokens[left].astype("<i4").tobytes(), 4 * np.cumsum(left.sum(axis=1))
                for j, start, end in zip(some.tolist(), [0, *ends.tolist()], ends.tolist()):
                    found[j] = data[start:end]
        return found

    def _merge_together(self, pieces: list[bytes], sizes: np.ndarray, level: int) -> np.ndarray:
        """Tokens at the byte positions where they start, for pieces of less than ``2 ** level`` bytes."""
        width, count = 1 << level, len(pieces)
        nowhere = width - 1
        inside = np.arange(width) < sizes[:, None]
        tokens = np.full((count, width), self._none, np.int64)
        tokens[inside] = self._single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(np.arange(1, width + 1) < sizes[:, None], np.arange(1, width + 1), nowhere)
        before = np.broadcast_to(np.arange(-1, width - 1), (count, width)).copy()
        before[:, 0] = nowhere

        # A node holds rank * width + position, so that the leftmost of equal ranks is the smallest.
        tree = np.full((count, 2 * width), _NEVER)
        rank = self._rank(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:-1] = np.where(rank == _NEVER, _NEVER, rank * width + np.arange(width - 1))
        for i in range(level - 1, -1, -1):
            low = 1 << i
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])

        flat, token, next_, last = tree.ravel(), tokens.ravel(), after.ravel(), before.ravel()
        live = np.arange(count)
        while True:
            best = flat[live * 2 * width + 1]
            live, best = live[best != _NEVER], best[best != _NEVER]
            if not len(live):
                return tokens
            row = live * width
            here = best & (width - 1)
            right = next_[row + here]
            beyond, left = next_[row + right], last[row + here]
            token[row + here] = best >> level
            token[row + right] = self._none
            next_[row + here] = beyond
            last[row + beyond] = here
            changed = np.stack([left, here, right])
            ranks = self._rank(token[row + changed[:2]], token[row + np.stack([here, beyond])])
            leaf = live * 2 * width + width + changed
            flat[leaf[2]] = _NEVER
            flat[leaf[:2]] = np.where(ranks == _NEVER, _NEVER, ranks * width + changed[:2])
            node = changed + width
            for _ in range(level):
                node = node >> 1
                child = live * 2 * width + 2 * node
                flat[live * 2 * width + node] = np.minimum(flat[child], flat[child + 1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        split = [self._split(t) for t in texts]
        distinct = set().union(*split)
        new = distinct.difference(self._codes)
        if len(self._codes) + len(new) > CACHED_PIECES:
            self._codes.clear()
            new = distinct
        unknown = []
        for piece in new:
            whole = self._ranks.get(piece.encode())
            if whole is None:
                unknown.append(piece)
            else:  # a piece that is a token needs no merges
                self._codes[piece] = whole.to_bytes(4, "little")
        self._codes.update(zip(unknown, self.merge([p.encode() for p in unknown])))
        return [np.frombuffer(b"".join(map(self._codes.__getitem__, pieces)), "<i4") for pieces in split]


@functools.lru_cache(maxsize=2)
def byte_pairs(data: bytes, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The encoder of a rank file's content; tasks that follow each other in a Python worker share it."""
    return BytePairs(read_ranks(data), pattern)


@functools.lru_cache(maxsize=2)
def token_bytes(data: bytes) -> list[bytes]:
    """The bytes of each token of a rank file's content, by id."""
    ranks = read_ranks(data)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def with_token_ids(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the ``token_ids`` of each ``text`` and their number, ``n_tokens``.

    ``ranks`` is the path of a rank file. Special tokens are not known: their
    strings in a text are ordinary text. A null text is encoded as an empty
    one, which has no ids. The new columns replace those of the same names.
    """
    with open(ranks, "rb") as file:
        data = file.read()

    def start() -> BatchFunction:
        encoder = byte_pairs(data, pattern)

        def compute(batch: pa.RecordBatch) -> dict:
            ids = [i for _, texts in chunks(texts_of(batch)) for i in encoder.encode([t.decode() for t in texts])]
            return {"token_ids": ids, "n_tokens": [len(i) for i in ids]}

        return compute

    return with_computed(docs, start, "token_ids array<int>, n_tokens int", batch_bytes=BATCH_BYTES)


def with_decoded_bytes(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with the bytes that its ``token_ids`` stand for, as ``decoded``.

    Missing ids decode to nothing. Ids that cut a character in two give bytes
    that are no valid text, so the result is binary. An id that the rank file
    doesn't have is an error.
    """
    with open(ranks, "rb") as file:
        data = file.read()

    def start() -> BatchFunction:
        bytes_of = token_bytes(data).__getitem__

        def compute(batch: pa.RecordBatch) -> dict:
            return {"decoded": [b"".join(map(bytes_of, ids.tolist())) for ids in _lists(batch.column("token_ids"))]}

        return compute

    return with_computed(encoded, start, "decoded binary", batch_bytes=BATCH_BYTES)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column of numbers; a null is an empty one."""
    for ids in column:
        yield ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)
