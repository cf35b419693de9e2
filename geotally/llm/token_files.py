"""Corpora of token ids in compact binary shards.

Each document's ids are one zstandard frame, compressed with a dictionary that
all frames share, so a short document costs little and can be read by itself.
A shard is a row of a Parquet table and holds, for documents in ascending
order: their ids, the offset of each frame, the frames, the number of tokens,
how many come before them in the range of ids, and the dictionary's hash. The dictionary lies beside the shards.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotally.llm.storage import partitions
from geotally.llm.wordhash import chunks

SHARD_BYTES = 8 << 20
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCS = 400
CACHED_WORDS = 800_000
_NO_ID = -(2**63)
_AFTER_LETTER = re.compile(rb"(?<=[a-z])(?=[!-@[-`{-~])")
_LETTERS = bytes(range(97, 123))
#: Texts that have equal ids if a tokenizer ignores case and parts letters from the ASCII signs after them.
_SAME_IF_PLAIN = [(b"AbC", b"abc"), *((b"ab%cab" % sign, b"ab %cab" % sign) for sign in range(33, 127) if not chr(sign).isalpha())]
_SHARD = "range int, number int, before long, n_tokens long, width int, dictionary_hash string, doc_ids binary, sizes binary, offsets binary, frames binary"


class Encoder:
    """Token ids of texts as little-endian bytes, each word encoded once.

    A tokenizer that drops white space and never joins words gives a text the
    ids of its words one after another; those are kept, up to ``CACHED_WORDS``.
    If it also ignores case and parts words from punctuation, letters and the
    punctuation after them are kept apart, in lower case, and plain words skip
    its normalisation and splitting. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._model = self._tokenizer.model
        self._words = _Words(self._encode_word)
        self._plain = False
        self._by_word = self._encode(b"a b\n a") == b"".join(map(self._encode, (b"a", b"b", b"a")))
        # Texts with marks of special tokens stay as they are: those are matched as they stand.
        self._plain = self._by_word and all(self._encode(a) == self._encode(b) for a, b in _SAME_IF_PLAIN)
        self._plain = self._plain and self._merge(_LETTERS) == self._encode(_LETTERS)
        self._marks = tuple({t.content.encode()[:1] for t in self._tokenizer.get_added_tokens_decoder().values()})

    def _bytes(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def _encode(self, text: bytes) -> bytes:
        return self._bytes(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def _merge(self, word: bytes) -> bytes:
        """Ids of a word that needs neither normalising nor splitting."""
        return self._bytes([token.id for token in self._model.tokenize(word.decode())])

    def _encode_word(self, word: bytes) -> bytes:
        return self._merge(word) if self._plain and word.isalpha() and word.islower() else self._encode(word)

    def encode(self, text: bytes) -> bytes:
        if not self._by_word:
            return self._encode(text)
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        if self._plain and not any(mark in text for mark in self._marks):
            text = _AFTER_LETTER.sub(b" ", text.lower())
        return b"".join(map(self._words.__getitem__, text.split()))


class _Words(dict):
    """Ids of words, each encoded when it is first asked for."""

    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = self._encode(word)
        return ids


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for each Python worker: tasks that follow each other share it."""
    return Encoder(definition)


def _train(samples: list[bytes]) -> bytes:
    """A dictionary from sampled frames' contents; for too few of them, the contents themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _write_shards(definition: str, end_id: int, dictionary: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition)
        compressor = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(dictionary))
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        digest, number, before = hashlib.sha256(dictionary).hexdigest(), 0, 0
        ids, sizes, frames, total = [], [], [], 0

        def shard() -> pd.DataFrame:
            offsets = np.cumsum([0, *map(len, frames)]).astype("<i8")
            packed = np.array(ids, "<i8").tobytes(), np.array(sizes, "<i8").tobytes(), offsets.tobytes(), b"".join(frames)
            row = (TaskContext.get().partitionId(), number, before, sum(sizes), encoder.width, digest, *packed)
            return pd.DataFrame([row], columns=[c.split()[0] for c in _SHARD.split(", ")])

        for batch in batches:
            for first, texts in chunks(batch["text"]):
                for i, data in enumerate(map(encoder.encode, texts)):
                    ids.append(batch["place"].iloc[first + i])
                    sizes.append(len(data) // encoder.width + 1)
                    frames.append(compressor.compress(data + end))
                    total += len(frames[-1])
                    if total >= SHARD_BYTES:
                        yield shard()
                        before += sum(sizes)
                        ids, sizes, frames, total, number = [], [], [], 0, number + 1
        if ids:
            yield shard()

    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write shards below ``path``.

    ``tokenizer`` is the path of a definition for the ``tokenizers`` library;
    ``end_id`` follows each document. Shards hold documents in ascending order
    of ``doc_id``, those without one first; rows with the same id are ordered by
    text. A null text is empty.

    The dictionary is trained on ``SAMPLE_DOCS`` documents, those with the
    smallest hash of their id; it changes the files' size but not their content.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("place"), F.col("text").cast("binary").alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"ids": [_encoder(definition).encode(t or b"") for t in batch["text"]]})

    sample = rows.orderBy(F.xxhash64("place"), "text").limit(SAMPLE_DOCS).mapInPandas(encode, "ids binary")
    dictionary = _train([bytes(r["ids"]) for r in sample.collect() if r["ids"]])
    spark = docs.sparkSession
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = rows.repartitionByRange(partitions(spark), "place").sortWithinPartitions("place", "text")
    ordered.mapInPandas(_write_shards(definition, end_id, dictionary), _SHARD).write.parquet(f"{path}/shards")


def frame(shard: pd.Series, i: int, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    """Token ids of a shard's document number ``i``, reading no other."""
    low, high = np.frombuffer(shard["offsets"], "<i8", 2, 8 * i)
    return np.frombuffer(decompressor.decompress(shard["frames"][low:high]), f"<u{shard['width']}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files below ``path``.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` its own
    with the end, and ``ids_crc32`` is the checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    shards = spark.read.schema(_SHARD).parquet(f"{path}/shards")
    # One row for each range of ids, of which there are as many as writing tasks.
    totals = sorted(tuple(r) for r in shards.groupBy("range").agg(F.sum("n_tokens")).collect())
    starts = dict(zip([r for r, _ in totals], np.cumsum([0, *(n for _, n in totals)])))
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        digest = hashlib.sha256(dictionary).hexdigest()
        for batch in batches:
            for _, shard in batch.iterrows():
                if shard["dictionary_hash"] != digest:
                    raise ValueError("a shard was written with another dictionary")
                ids, sizes = (np.frombuffer(shard[c], "<i8") for c in ("doc_ids", "sizes"))
                first = starts[shard["range"]] + shard["before"]
                sums = [zlib.crc32(frame(shard, i, decompressor).astype("<u4").tobytes()) for i in range(len(ids))]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.Series(ids, dtype="Int64").mask(ids == _NO_ID),
                        "start": first + np.cumsum(sizes) - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": np.array(sums, np.int64),
                    }
                )

    return shards.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
