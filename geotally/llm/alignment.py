"""Alignment of the tokens that two tokenizers give the same text.

Tokens end at byte offsets. Where tokens of both ends coincide, they cut the
text into groups; within a group, tokens of the two are linked if they share bytes.
The coincidences come from a galloping intersection: each end in the shorter
list is looked up in the longer one by steps that double from the position of an
earlier end, then by halving the last step. The positions found are ranks, and
the difference between two neighbours' ranks is the range of tokens that overlap.

Documents are worked on in blocks. A block keeps its tokens in a table and the
number of times that each pair of token ids is linked in it, which is a small
fraction of its links. Spark adds those numbers up over the corpus and returns
the totals to each block that asked for them.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geotally.llm.byte_pairs import SPLIT_PATTERN, read_ranks, token_bytes
from geotally.llm.columns import smaller_batches, texts_of
from geotally.llm.storage import stored
from geotally.llm.wordhash import chunks

BLOCK_BYTES = 1 << 21
BLOCK = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, ids_a binary, ids_b binary, pairs array<long>, counts array<long>"
)
ALIGNMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
# Texts that are encoded at a time within a block.
ENCODED_BYTES = 1 << 18
# Ends looked up from the position of one earlier end.
STRIDE = 16
# Words that a Python worker remembers at most.
CACHED_WORDS = 100_000


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of some ascending numbers, the index of the first in ``among`` that is not smaller.

    The largest number in ``among`` must not be smaller than any of them.
    """
    low = np.zeros(len(wanted), np.int64)
    if len(wanted) > STRIDE:
        low = np.repeat(gallop(wanted[::STRIDE], among), STRIDE)[: len(wanted)]
    step, moving = 1, np.arange(len(wanted))
    high = low.copy()
    while len(moving):  # all before ``low`` are smaller; ``high`` is not, once it stops
        moving = moving[among[high[moving]] < wanted[moving]]
        low[moving] = high[moving] + 1
        high[moving] = np.minimum(high[moving] + step, len(among) - 1)
        step *= 2
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        smaller = among[middle] < wanted
        low = np.where(open_ & smaller, middle + 1, low)
        high = np.where(open_ & ~smaller, middle, high)
    return low


@dataclass
class Alignment:
    """Indexes of the tokens that end together, in both lists, and of those that are linked."""

    ends_a: np.ndarray
    ends_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align tokens of the given sizes in bytes, which cover the same text; links are in the text's order."""
    if len(sizes_a) > len(sizes_b):
        turned = align(sizes_b, sizes_a)
        return Alignment(turned.ends_b, turned.ends_a, turned.links_b, turned.links_a)
    kind = np.int32 if sizes_a.sum() < 1 << 31 else np.int64
    short, long = np.cumsum(sizes_a, dtype=kind), np.cumsum(sizes_b, dtype=kind)
    rank = gallop(short, long)
    together = long[rank] == short if len(short) else np.zeros(0, bool)
    # A token overlaps those from the one that holds its first byte to the one that holds its last.
    first = np.concatenate([[0], (rank + together)[:-1]])[: len(short)]
    count = rank - first + 1
    before = np.cumsum(count) - count
    links = np.arange(count.sum()) + np.repeat(first - before, count)
    return Alignment(np.flatnonzero(together), rank[together], np.repeat(np.arange(len(short)), count), links)


def _numbers(highest: int) -> np.ndarray:
    """The decimal digits of all ids, one row each, filled up with zero bytes; the last column is free."""
    width = len(str(highest)) + 1
    return np.arange(highest + 1).astype(f"S{width}").view(np.uint8).reshape(-1, width)


def groups_text(a: np.ndarray, b: np.ndarray, found: Alignment, limits_a: np.ndarray, limits_b: np.ndarray) -> list[str]:
    """Groups of each document as ``a1,a2|b1;a3|b2,b3``; the limits are where documents begin and end in the ids."""
    start_a, start_b = (np.concatenate([[0], ends + 1]) for ends in (found.ends_a, found.ends_b))
    place_a = np.arange(len(a)) + np.repeat(start_b[:-1], np.diff(start_a))
    place_b = np.arange(len(b)) + np.repeat(start_a[1:], np.diff(start_b))
    digits = _numbers(int(max(a.max(initial=0), b.max(initial=0))))
    signs = np.empty((len(a) + len(b), digits.shape[1]), np.uint8)
    signs[place_a], signs[place_b] = digits[a], digits[b]
    signs[:, -1] = ord(",")
    signs[place_a[found.ends_a], -1] = ord("|")
    signs[place_b[found.ends_b], -1] = ord(";")
    limits = limits_a + limits_b
    signs[limits[1:][np.diff(limits) > 0] - 1, -1] = 0
    used = signs != 0
    text = signs[used].tobytes().decode("ascii")
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[limits].tolist()
    return [text[i:j] for i, j in zip(ends, ends[1:])]


class Tokenizers:
    """A byte-pair encoder and a SentencePiece model, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self._encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._piece_bytes = [
            bytes([int(self._pieces.id_to_piece(i)[3:5], 16)]) if self._pieces.is_byte(i) else self._pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self._pieces.get_piece_size())
        ]
        # Whether every word is encoded on its own: no piece goes on after a word's end.
        self._apart = not any(b" " in piece.lstrip(b" ") for piece in self._piece_bytes)
        self._words: dict[str, bytes] = {}
        self.sizes_a = np.array([len(t) for t in token_bytes(ranks)])
        self.sizes_b = np.array([len(t) for t in self._piece_bytes])

    def encode(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of a space and each text by both; none where the text is empty or the pieces don't give it back."""
        found_a, found_b = [], []
        for _, part in chunks(texts, ENCODED_BYTES):
            plain = [t.decode() for t in part]
            for text, ids in zip(plain, self._piece_ids(plain)):
                found_a.append(self._encoder.encode_to_numpy(" " + text if ids else ""))
                found_b.append(np.frombuffer(ids, "<u4"))
        return found_a, found_b

    def _piece_ids(self, texts: list[str]) -> list[bytes]:
        """The pieces of each text as 32-bit numbers, from those of its words, which are encoded once."""
        split = [t.split(" ") for t in texts]
        words = set().union(*split)
        new = words.difference(self._words)
        if len(self._words) + len(new) > CACHED_WORDS:
            self._words.clear()
            new = words
        self._words.update(zip(new, self._restoring(list(new))))
        found = []
        for text, parts in zip(texts, split):
            codes = list(map(self._words.__getitem__, parts)) if self._apart else [b""]
            # Several spaces in a row may be one piece; a word that isn't given back may still be part of a text that is.
            found.append(b"".join(codes) if all(codes) or not text else self._restoring([text])[0])
        return found

    def _restoring(self, texts: list[str]) -> list[bytes]:
        """The pieces of each text, or nothing if they don't stand for a space and the text."""
        found = []
        for text, ids in zip(texts, self._pieces.encode(texts, num_threads=1)):
            whole = text and b"".join(map(self._piece_bytes.__getitem__, ids)) == b" " + text.encode()
            found.append(array("I", ids).tobytes() if whole else b"")
        return found


@functools.lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(ranks, model)


def _packed(ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """Ids below the length of ``sizes``, compressed: the tokens of a corpus take more room than its text."""
    return zstandard.compress(ids.astype(np.min_scalar_type(len(sizes))).tobytes(), 1)


def _unpacked(data: bytes, sizes: np.ndarray) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.min_scalar_type(len(sizes)))


def _values(numbers: pa.ListScalar) -> np.ndarray:
    return numbers.values.to_numpy() if numbers.is_valid else np.zeros(0, np.int64)


def _encode_blocks(ranks: bytes, model: bytes):
    """Turn documents into blocks: all tokens, and how often each pair of ids is linked."""
    schema = to_arrow_schema(T.StructType.fromDDL(BLOCK))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = _tokenizers(ranks, model), TaskContext.get().partitionId() << 32
        for batch in smaller_batches(batches, 2 * BLOCK_BYTES):
            for first, texts in chunks(texts_of(batch), BLOCK_BYTES):
                a, b = both.encode(texts)
                joined_a, joined_b = np.concatenate(a), np.concatenate(b)
                found = align(both.sizes_a[joined_a], both.sizes_b[joined_b])
                pairs = joined_a[found.links_a].astype(np.int64) * len(both.sizes_b) + joined_b[found.links_b]
                pairs, counts = np.unique(pairs, return_counts=True)
                columns = {
                    "block": [number],
                    "doc_ids": [batch.column("doc_id").slice(first, len(texts)).to_pylist()],
                    "n_a": [[len(i) for i in a]],
                    "n_b": [[len(i) for i in b]],
                    "ids_a": [_packed(joined_a, both.sizes_a)],
                    "ids_b": [_packed(joined_b, both.sizes_b)],
                    "pairs": [pairs],
                    "counts": [counts],
                }
                yield pa.RecordBatch.from_pydict(columns, schema)
                number += 1

    return encode


def _describe_blocks(sizes_a: np.ndarray, sizes_b: np.ndarray):
    """Turn a block, with the corpus-wide totals of its pairs, into one row for each document."""
    schema = to_arrow_schema(T.StructType.fromDDL(ALIGNMENT))

    def describe(blocks: pa.Table) -> pa.Table:
        block = {name: blocks.column(name)[0] for name in blocks.column_names}
        a, b = _unpacked(block["ids_a"].as_py(), sizes_a), _unpacked(block["ids_b"].as_py(), sizes_b)
        known, totals, best, n_a, n_b = (_values(block[name]) for name in ("known", "totals", "best", "n_a", "n_b"))
        found = align(sizes_a[a], sizes_b[b])
        limits_a, limits_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        links = np.searchsorted(found.links_a, limits_a)
        order = np.argsort(known)
        pairs = a[found.links_a].astype(np.int64) * len(sizes_b) + b[found.links_b]
        at = order[np.searchsorted(known[order], pairs)]
        columns = {
            "doc_id": block["doc_ids"].values,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(np.searchsorted(found.ends_a, limits_a)),
            "n_links": np.diff(links),
            "n_best": np.diff(np.concatenate([[0], np.cumsum(best[at])])[links]),
            "count_sum": np.diff(np.concatenate([[0], np.cumsum(totals[at])])[links]),
            "groups": groups_text(a, b, found, limits_a, limits_b),
        }
        return pa.Table.from_pydict(columns, schema)

    return describe


def token_alignments(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """How the tokens of a byte-pair encoder (A) and a SentencePiece model (B) match in each ``text``.

    ``ranks`` and ``model`` are the paths of a rank file and of a model that puts
    a space before each text; A encodes the text with that space too. Returns
    for each row of ``docs``: ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``
    between common ends, ``n_links`` between tokens that share bytes, and
    ``groups`` with their ids, such as ``a1,a2|b1;a3|b2,b3``.

    Over all documents, each pair of ids is linked some number of times.
    ``count_sum`` adds these numbers up for the links of a document, and
    ``n_best`` counts its links whose number no other partner of the B id exceeds.

    A text that is null or empty, or that the pieces don't give back exactly,
    has no tokens: zeros and empty groups. Repeated rows count as often as they occur.
    """
    with open(ranks, "rb") as file:
        rank_data = file.read()
    with open(model, "rb") as file:
        model_data = file.read()
    both = Tokenizers(rank_data, model_data)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = stored(
        texts.mapInArrow(_encode_blocks(rank_data, model_data), BLOCK),
        "token_blocks",
    )
    linked = blocks.select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("link")).select("block", "link.*")
    piece = F.col("pair") % len(both.sizes_b)
    totals = linked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("total")).withColumn("piece", piece)
    highest = totals.groupBy("piece").agg(F.max("total").alias("highest"))
    totals = stored(
        totals.join(highest, "piece").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")), "pair_totals"
    )
    # A block asks for each of its pairs once, so its answer is no longer than the block.
    answers = linked.select("block", F.col("pairs").alias("pair")).join(totals, "pair").groupBy("block")
    answers = answers.agg(F.collect_list(F.struct("pair", "total", "best")).alias("answer"))
    answered = blocks.drop("pairs", "counts").join(answers, "block", "left").select(
        "*", F.col("answer.pair").alias("known"), F.col("answer.total").alias("totals"), F.col("answer.best").alias("best")
    )
    # The join has sorted the blocks, so each goes to Python on its own without another shuffle.
    return answered.drop("answer").groupBy("block").applyInArrow(_describe_blocks(both.sizes_a, both.sizes_b), ALIGNMENT)
