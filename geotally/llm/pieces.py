"""Encoding texts into SentencePiece ids, and decoding them, with shared prefixes.

A byte-pair model merges neighbouring pieces, best score first. Its result has
a property that allows one forward pass, as in a Viterbi search: the pieces of a
prefix ``x[:i]`` are those of a shorter prefix and one last piece, and exactly
one last piece is possible: the one that would stay apart from the piece before
it if the two were encoded alone. So each position of a word has one best last
piece that depends only on the characters before it.

The distinct words of a batch are sorted, which arranges them as a trie, and
visited depth first: positions that a word shares with the one before keep
their results. White space is marked as a character of its own and no piece
crosses from a word into the next mark, so words are encoded one by one.
"""

from __future__ import annotations

import functools
import math
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from geotally.llm.columns import BatchFunction, texts_of, with_computed
from geotally.llm.wordhash import chunks

MARK = "▁"
CACHED_WORDS = 800_000
_WORDS = re.compile(f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+")


def _marked_words(text: str) -> list[str]:
    """The words of a text, each with the marks before it, and its line breaks; some may be empty."""
    marked = MARK + text.replace(" ", MARK)
    if MARK * 2 in marked:
        return _WORDS.findall(marked)
    return marked.replace(MARK, " " + MARK).replace("\n", " \n ").split(" ")


class PieceModel:
    """A SentencePiece byte-pair model with byte fallback and unchanged input."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._texts: list[bytes] = []
        self._bytes = [b""] * 256
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self._bytes[value] = self._code(i)
                self._texts.append(bytes([value]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self._texts.append(b"")
            else:
                self._ids[piece], self._scores[piece] = i, processor.get_score(i)
                self._texts.append(piece.replace(MARK, " ").encode())
        self._codes = {piece: self._code(i) for piece, i in self._ids.items()}
        # For the last two characters of a piece, the lengths that such pieces have.
        lengths: dict[str, set[int]] = {}
        for piece in self._ids:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self._lengths = {end: sorted(found) for end, found in lengths.items()}
        self._apart: dict[tuple[str, str], bool] = {}
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._words: dict[str, bytes] = {}

    @staticmethod
    def _code(i: int) -> bytes:
        return i.to_bytes(4, "little")

    def _merged(self, text: str, left: int = 1) -> list[str]:
        """The pieces of a short string: merge the best-scored neighbours, the leftmost of equals, until none fit or ``left`` are left."""
        parts = list(text)
        while len(parts) > left:
            scored = [(self._scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores]
            if not scored:
                return parts
            i = -max(scored)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _merged_from(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merge into this one last; none if merging its characters gives other pieces."""
        if piece not in self._halves:
            halves = self._merged(piece, 2)
            self._halves[piece] = (halves[0], halves[1]) if len(halves) == 2 and piece in self._scores else None
        return self._halves[piece]

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging ``before + piece`` ends with these two pieces.

        Undoes their merges, the last first. At each step the pieces that then
        met must not have had a better merge with each other than the one undone.
        """
        scores, undone, first = self._scores, -math.inf, False
        left, right = before, piece
        apart = len(piece) == 1 or self._merged_from(piece) is not None
        while apart and left:
            across = scores.get(left + right, -math.inf)
            if across > undone or first and across == undone:
                apart = False
            elif len(right) > 1 and (len(left) == 1 or scores[right] <= scores[left]):
                undone, first, right = scores[right], True, self._merged_from(right)[0]
            elif len(left) > 1:
                undone, first, left = scores[left], False, self._merged_from(left)[1]
            else:
                break
        if len(self._apart) > 2 * CACHED_WORDS:
            self._apart.clear()
        self._apart[before, piece] = apart
        return apart

    def _learn(self, words: list[str]) -> None:
        """Encode new words in sorted order, each from where it parts from the one before."""
        last, codes = [""], [b""]
        before = ""
        code_of, lengths, known = self._codes, self._lengths, self._apart
        for word in sorted(words):
            if word.startswith(MARK * 2):  # runs of marks merge by equal scores, for which the order counts
                parts = self._merged(word)
                self._words[word] = b"".join(code_of[p] if p in code_of else self._fallback(p) for p in parts)
                continue
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :], codes[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in (*lengths.get(word[max(end - 2, 0) : end], ()), 1):
                    piece = word[max(end - length, 0) : end]
                    if piece in code_of:
                        previous = last[end - len(piece)]
                        apart = known.get((previous, piece))
                        if apart or apart is None and self._stay_apart(previous, piece):
                            last.append(piece)
                            codes.append(codes[end - len(piece)] + code_of[piece])
                            break
                else:  # a character that no piece has
                    last.append("")
                    codes.append(codes[end - 1] + self._fallback(word[end - 1]))
            before = word
            self._words[word] = codes[-1]

    def _fallback(self, character: str) -> bytes:
        return b"".join(self._bytes[b] for b in character.encode())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        split = [_marked_words(t) if t else [] for t in texts]
        distinct = set().union(*split)
        new = distinct.difference(self._words)
        if len(self._words) + len(new) > CACHED_WORDS:
            self._words.clear()
            new = distinct
        self._learn(list(new))
        return [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the mark that encoding puts first."""
        return b"".join(map(self._texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@functools.lru_cache(maxsize=1)
def _model(data: bytes) -> PieceModel:
    """One model for each Python worker: tasks that follow each other share it."""
    return PieceModel(data)


def with_piece_ids(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``piece_ids``, their number ``n_pieces``, and whether they decode to the text, ``restored``.

    ``model`` is the path of a SentencePiece byte-pair model. A null text is
    encoded as an empty one. The new columns replace those of the same names.
    """
    with open(model, "rb") as file:
        data = file.read()

    def start() -> BatchFunction:
        pieces = _model(data)

        def compute(batch: pa.RecordBatch) -> dict:
            ids, restored = [], []
            for _, texts in chunks(texts_of(batch)):
                plain = [t.decode() for t in texts]
                found = pieces.encode(plain)
                ids += found
                restored += [pieces.decode(i) == t for i, t in zip(found, plain)]
            return {"piece_ids": ids, "n_pieces": [len(i) for i in ids], "restored": restored}

        return compute

    return with_computed(docs, start, "piece_ids array<int>, n_pieces int, restored boolean")
