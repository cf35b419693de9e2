"""Groups of near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard likeness of their sets of word
shingles reaches a threshold. Candidates come from tables of MinHash values:
two documents that agree on a table's key meet there. Instead of hashing anew
for each of ``side * side`` tables, two collections of ``side`` short keys are
computed and every pair of one from each forms a table key, so 2 * 14 short
keys (84 MinHash values) serve 196 tables. Two documents of likeness 0.8 miss
each other in all tables with a chance below 1 in 10,000, and of 0.85 below 1
in a million.

Documents that meet in a table, directly or through others, form a candidate
group. Within such a group every pair is compared on full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.components import connected_components
from geotally.llm.storage import stored
from geotally.llm.wordhash import RunHashes, chunks, mix, words_of

SIDE, ROWS = 14, 3
BLOCK_DOCS = 1024
# Sets whose links to all others are computed together.
STRIP = 128
_FACTORS = mix(np.arange(1, 2 * SIDE * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text: runs of ``width`` words, or all words if fewer."""
    words = words_of([t.lower() for t in texts])
    runs, first = RunHashes(words.hashes), words.offsets()
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        starts = np.arange(a, max(b - width, a) + 1) if b > a else np.arange(0)
        sets.append(np.unique(runs.get(starts, np.minimum(starts + width, b))))
    return sets


def _short_keys(shingles: np.ndarray) -> np.ndarray:
    """``2 * SIDE`` keys, each from the smallest values of ``ROWS`` hash functions over a set."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(lowest, (_FACTORS[:, None] * shingles[None, i : i + 4096]).min(axis=1), out=lowest)
    keys = np.arange(1, 2 * SIDE + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys + lowest[row :: ROWS])
    return keys


def _sign(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                sets = shingle_sets(texts, width)
                keys = [_short_keys(s) if len(s) else None for s in sets]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[first : first + len(texts)].astype("Int64").array,
                        "n_shingles": [len(s) for s in sets],
                        "digest": [hashlib.blake2b(t.lower(), digest_size=16).digest() for t in texts],
                        "first_keys": [None if k is None else k[:SIDE].view(np.int64) for k in keys],
                        "second_keys": [None if k is None else k[SIDE:].astype(np.uint32).view(np.int32) for k in keys],
                    }
                )

    return sign


def _labels(linked: np.ndarray) -> np.ndarray:
    """Component of each node of a symmetric matrix of links, as its first node's index."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            label[i] = i
            edge = np.array([i])
            while len(edge):
                near = linked[edge].any(axis=0) & (label < 0)
                label[near] = i
                edge = np.flatnonzero(near)
    return label


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets reach the likeness ``percent`` / 100, each with each.

    Sizes of all intersections come from products of incidence matrices over
    the shingles that at least two sets hold, some hundred shingles at a time.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    renumbered = np.cumsum(counts > 1) - 1
    column, member = renumbered[column[shared]], member[shared]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((counts > 1).sum()), 512):
        a, b = np.searchsorted(column, [low, low + 512])
        has = np.zeros((len(sets), 512), np.float32)
        has[member[a:b], column[a:b] - low] = 1
        for i in range(0, len(sets), STRIP):  # the product of a strip, not of all sets, beside the sum
            common[i : i + STRIP] += has[i : i + STRIP] @ has.T
    linked = np.zeros(common.shape, bool)
    for i in range(0, len(sets), STRIP):
        strip = common[i : i + STRIP].astype(np.int64)
        linked[i : i + STRIP] = 100 * strip >= percent * (sizes[i : i + STRIP, None] + sizes[None, :] - strip)
    return linked


def _compare(width: int, percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = [shingle_sets([group["text"].iloc[i]], width)[0] for i in order]
        label = _labels(linked_pairs(sets, percent))
        ids = ids[order]
        return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(ids))]

    return compare


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    Shingles are runs of ``width`` words in lower-cased text (A-Z only); a text
    with fewer words is one shingle, and a text without words, or null, has
    none and is linked with nothing. ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that bears it.

    Equal texts are one node from the start, so thousands of copies cost one
    comparison. A candidate group of more than ``BLOCK_DOCS`` documents is cut
    into blocks, and each pair of blocks is compared in a task of its own.
    Rows that repeat a ``doc_id`` are one document; a row without one stands
    alone and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = stored(
        texts.mapInPandas(
            _sign(width),
            "doc_id long, n_shingles long, digest binary, first_keys array<long>, second_keys array<int>",
        ),
        "signatures",
    )
    full = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    nodes = full.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("first_keys").alias("first_keys"), F.first("second_keys").alias("second_keys")
    )
    # Half keys that only one text has can't form a shared table key.
    halves = nodes.select("node", F.explode("first_keys").alias("half"), "second_keys")
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    tables = halves.join(shared, "half").select("node", "half", F.posexplode("second_keys").alias("side", "other"))
    tables = tables.select("node", F.xxhash64("half", "side", "other").alias("key"))
    lowest = tables.groupBy("key").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = tables.join(lowest, "key").select(F.col("node").alias("a"), "b")
    groups = connected_components(met)

    blocks = F.ceil(F.col("size") / BLOCK_DOCS).cast("int")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    placed = groups.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = placed.select(
        "doc_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    # A shuffle join at every size: the texts outgrow a broadcast.
    links = pairs.join(texts.hint("merge"), "doc_id").groupBy("component", "low", "high").applyInPandas(_compare(width, percent), "a long, b long")
    found = connected_components(links)

    named = nodes.select("digest", "node").join(found, "node", "left")
    named = named.select("digest", F.coalesce("component", "node").alias("component"))
    known = full.select("doc_id", "n_shingles", "digest").join(named, "digest").select("doc_id", "n_shingles", "component")
    alone = signed.where((F.col("n_shingles") == 0) | F.col("doc_id").isNull())
    result = known.union(alone.select("doc_id", "n_shingles", "doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id."""
    dropped = near_duplicate_groups(docs, width, percent).where(~F.col("kept")).select("doc_id").distinct()
    # Both sides grow with the corpus, so they are shuffled at every size.
    return docs.hint("merge").join(dropped, "doc_id", "left_anti").select(*docs.columns)
