"""Finding benchmark passages in training documents.

A passage of ``window`` consecutive words that a document shares with a
benchmark item is a hit. Both sides are winnowed first: of the short word
grams in each window, the smallest hash is a seed. Equal windows have equal
seeds, so every shared window leaves a seed that both sides have; only
documents with a common seed are compared window by window.

All steps are Spark's own functions, joins and aggregates.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.columns import unused_names
from geotally.llm.storage import stored

GRAM = 5
_NO_ID = -(2**63)
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def lowered_hashes(text: Column) -> Column:
    """A hash for each word, with A-Z in lower case."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(words(lowered), lambda w: F.xxhash64(w))


def grams(hashes: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order; none if there are fewer words."""
    starts = F.when(F.size(hashes) >= width, F.sequence(F.lit(1), F.size(hashes) - (width - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, width))), F.array().cast("array<bigint>"))


def _short_seeds(length: int) -> Column:
    return F.transform(grams(F.col("words"), length), lambda g: F.xxhash64(g, F.lit(length)))


def _places(length: int) -> Column:
    """Start, length and hash of every run of ``length`` words."""
    return F.transform(
        grams(F.col("words"), length),
        lambda g, i: F.struct(i.alias("start"), F.lit(length).alias("length"), g.alias("hash")),
    )


def _seeds(df: DataFrame, window: int, short: list[int]) -> DataFrame:
    """Replace ``words`` by a row for each distinct seed: winnowed grams, and all grams of the short lengths."""
    width = window - GRAM + 1
    df = df.withColumn("grams", grams(F.col("words"), GRAM))
    starts = F.when(F.size("grams") >= width, F.sequence(F.lit(1), F.size("grams") - (width - 1)))
    winnowed = F.transform(starts, lambda i: F.array_min(F.slice("grams", i, width)))
    seeds = [F.coalesce(winnowed, F.array().cast("array<bigint>"))]
    # The length is hashed with a short item's words: its seeds are apart from the winnowed ones.
    seeds += [_short_seeds(n) for n in short]
    seeds = F.array_distinct(F.concat(*seeds)) if short else F.array_distinct(seeds[0])
    return df.select(*[c for c in df.columns if c not in ("words", "grams")], F.explode(seeds).alias("seed"))


def _windows(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``words`` by a row for each run of each of the lengths."""
    each = [_places(n) for n in lengths]
    others = [c for c in df.columns if c != "words"]
    return df.select(*others, F.inline(F.concat(*each) if len(each) > 1 else each[0]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, text_hash, n_words, n_hit, items)`` for every row of ``docs``.

    ``n_hit`` counts the document's words inside any place where a window of an
    item stands, and ``items`` lists the ids, as sorted strings, of the items
    with such places. An item with fewer than ``window`` words, but not none, is
    one window. Letters A-Z match in either case. Null texts have no words;
    repeated items count once; an item without an id counts for ``n_hit`` only.
    Rows that share an id are told apart by ``text_hash``.
    """
    key = ["place", "text_hash"]
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("place"), F.xxhash64("text").alias("text_hash"), "text"
    )
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), lowered_hashes(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .distinct(),
        "items",
    )
    # At most window - 1 numbers.
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < window).distinct().collect())

    long_items = items.where(F.size("words") >= window)
    seeds = _seeds(long_items, window, []).select("seed")
    item_windows = _windows(long_items, [window])
    for n in short:
        own = items.where(F.size("words") == n)
        seeds = seeds.union(_seeds(own, window, [n]).select("seed"))
        item_windows = item_windows.union(_windows(own, [n]))
    item_windows = stored(item_windows.select("item_id", "length", "hash").distinct(), "item_windows")

    hashed = rows.select(*key, lowered_hashes(F.col("text")).alias("words"))
    suspects = _seeds(hashed, window, short).join(seeds.distinct(), "seed", "left_semi").select(*key).distinct()
    compared = rows.hint("merge").join(stored(suspects, "suspects"), key, "left_semi").select(*key, lowered_hashes(F.col("text")).alias("words"))
    places = _windows(compared, [window, *short]).join(item_windows.select("length", "hash").distinct(), ["length", "hash"], "left_semi")
    places = stored(places.distinct(), "places")

    covered = places.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")).distinct()
    hit = covered.groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit"))
    found = places.select(*key, "length", "hash").distinct().join(item_windows, ["length", "hash"])
    found = found.groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    counted = rows.select("place", "text_hash", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (
        counted.join(hit.join(found, key), key, "left")
        .select(
            F.when(F.col("place") != _NO_ID, F.col("place")).alias("doc_id"),
            "text_hash",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that share a window of words with a benchmark item."""
    hits = benchmark_hits(docs, benchmark, window).where("n_hit > 0")
    hit_id, hit_text = unused_names(docs, "_hit_id", "_hit_text")
    same = F.col("doc_id").eqNullSafe(F.col(hit_id)) & (F.xxhash64("text") == F.col(hit_text))
    # Both sides grow with the corpus, so they are shuffled at every size.
    return docs.hint("merge").join(hits.select(F.col("doc_id").alias(hit_id), F.col("text_hash").alias(hit_text)), same, "left_anti")
