"""Streaming ingest of delivered feed lines with running reports.

A ``readStream`` over the landing folder of feed-line files drives
``foreachBatch``. Each micro-batch becomes one load of
:func:`geotally.plans.feed.load_deliveries` numbered by the batch id: new
files' earliest deliveries are parsed into the tweet table, malformed lines
are quarantined, and every running report writes the *delta* of its
aggregate for the batch. The batch is published by its ``loaded_files``
record, written last.

Exactly once: Spark's checkpoint replays an unfinished batch with the same
id and the same rows; a batch already recorded is skipped, and the rows of
an unrecorded attempt are never read. A running report is the sum of its
recorded deltas, so no state grows in the stream itself and a hot key is
combined map-side in every batch. A delivery may span micro-batches: later
ones add the lines that are still missing. Deliveries may also arrive out of
order: every row and delta names its delivery, and readers take those of each
file's earliest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.text import char_count, piece_count
from geotally.functions.time import local_hour
from geotally.operators import naive_bayes as nb
from geotally.operators.ranking import top_k
from geotally.plans.words import counted_words
from geotally.plans.feed import _committed, load_deliveries, loaded_files, pending_deliveries, posting_delays
from geotally.schema import FEED_LINE_SCHEMA
from geotally.sources.feed import DELIVERY_KEY, LINE_KEY

Delta = Callable[[DataFrame], DataFrame]


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed-line Parquet files arriving in ``source`` (a folder, or one file) as a stream."""
    # Folder names such as date=... below the source are not columns of the feed.
    reader = spark.readStream.schema(FEED_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark watches a plain path only if it is a folder. A pattern that matches
    # nothing but the path itself stands for a file just as well.
    path = source.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


# Deltas of the running reports, per delivery, as functions of the loaded tweets.


def country_counts(tweets: DataFrame) -> DataFrame:
    return tweets.groupBy(*DELIVERY_KEY, "country_name").agg(F.count(F.lit(1)).alias("tweet_count"))


def hourly_counts(tweets: DataFrame) -> DataFrame:
    return (
        tweets.where(F.col("timezone_offset").isNotNull())
        .select(*DELIVERY_KEY, "country_name", local_hour("utc_time", "timezone_offset").alias("local_hour"))
        .groupBy(*DELIVERY_KEY, "country_name", "local_hour")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )


def city_counts(tweets: DataFrame, country_code: str = "US", place_type: str = "city") -> DataFrame:
    return (
        tweets.where((F.col("country_code") == country_code) & (F.col("place_type") == place_type))
        .groupBy(*DELIVERY_KEY, "place_name")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )


def word_counts(stop_words: DataFrame, country_code: str = "US", min_chars: int = 2) -> Delta:
    def build(tweets: DataFrame) -> DataFrame:
        return counted_words(tweets.where(F.col("country_code") == country_code), stop_words, min_chars, DELIVERY_KEY)

    return build


def summary_parts(tweets: DataFrame) -> DataFrame:
    """Additive parts of the dataset summary: counts, sums and extremes."""
    return tweets.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.min("latitude").alias("min_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("latitude").alias("max_latitude"),
        F.max("longitude").alias("max_longitude"),
        F.sum(char_count("tweet_text")).alias("chars"),
        F.sum(piece_count("tweet_text")).alias("words"),
    )


SUMMARY_DISTINCT = {"user": "username", "country": "country_name", "place": "place_name", "language": "language"}


def distinct_values(tweets: DataFrame) -> DataFrame:
    """``(kind, value)`` of the users, countries, places and languages of a batch."""
    parts = [tweets.select(*DELIVERY_KEY, F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in SUMMARY_DISTINCT.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def place_winners(model: nb.NaiveBayesModel) -> Delta:
    """Winning places of each loaded tweet's text under a fitted model."""
    table = nb.scoring_table(model)

    def build(tweets: DataFrame) -> DataFrame:
        queries = tweets.select(
            F.concat_ws("\u0000", *(F.col(c).cast("string") for c in LINE_KEY)).alias("query_id"),
            *LINE_KEY,
            F.col("tweet_text").alias("text"),
        )
        keys = queries.select("query_id", *LINE_KEY)
        wins = nb.classify(table, queries.select("query_id", "text"))
        return wins.join(keys, "query_id").select(*LINE_KEY, "place_name", "log_score")

    return build


def run_feed_stream(
    spark: SparkSession,
    source: str,
    root: str,
    derived: dict[str, Delta] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run the ingest stream from ``source`` into ``root``.

    The checkpoint lives in ``root/_checkpoint``; running again with the same
    ``root`` resumes after the last finished batch. With ``available_now``
    the stream processes what has arrived and stops; otherwise the running
    query is returned.
    """
    derived = derived or {}

    def process(batch: DataFrame, batch_id: int) -> None:
        log = loaded_files(spark, root)
        if log is not None and log.where(F.col("load_id") == batch_id).limit(1).count() > 0:
            return  # already recorded by an earlier attempt
        batch = batch.persist()
        deliveries = pending_deliveries(spark, batch, root, in_parts=True)
        load_deliveries(spark, batch, root, batch_id, deliveries, derived, in_parts=True)
        batch.unpersist()

    writer = read_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def read_deltas(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Recorded per-batch rows of a running report."""
    return _committed(spark, root, f"derived/{name}")


def running_total(spark: SparkSession, root: str, name: str, keys: list[str], value: str) -> DataFrame | None:
    """The current value of a running count: its recorded deltas summed per key."""
    deltas = read_deltas(spark, root, name)
    if deltas is None:
        return None
    return deltas.groupBy(*keys).agg(F.sum(value).alias(value))


def running_top(spark: SparkSession, root: str, name: str, key: str, value: str, k: int, rank: str) -> DataFrame | None:
    totals = running_total(spark, root, name, [key], value)
    return None if totals is None else top_k(totals, k, value, key, rank).select(rank, key, value)


def running_summary(spark: SparkSession, root: str) -> DataFrame | None:
    """The dataset summary of everything loaded, from the recorded summary parts."""
    parts = read_deltas(spark, root, "summary_parts")
    values = read_deltas(spark, root, "distinct_values")
    if parts is None or values is None:
        return None
    totals = parts.agg(
        F.sum("tweet_count").alias("tweet_count"),
        F.min("min_latitude").alias("min_latitude"),
        F.min("min_longitude").alias("min_longitude"),
        F.max("max_latitude").alias("max_latitude"),
        F.max("max_longitude").alias("max_longitude"),
        (F.sum("chars") / F.sum("tweet_count")).alias("avg_chars"),
        (F.sum("words") / F.sum("tweet_count")).alias("avg_words"),
    )
    per_kind = values.select("kind", "value").distinct().groupBy("kind").agg(F.count(F.lit(1)).alias("n"))

    def distinct_count(kind: str):
        # A scalar subquery over the (one row per kind) table.
        return per_kind.where(F.col("kind") == kind).select(F.coalesce(F.sum("n"), F.lit(0))).scalar()

    return totals.select(
        F.coalesce("tweet_count", F.lit(0)).cast("long").alias("tweet_count"),
        *[distinct_count(k).cast("long").alias(f"{k}_count") for k in SUMMARY_DISTINCT],
        "min_latitude", "min_longitude", "max_latitude", "max_longitude", "avg_chars", "avg_words",
    )


LATE_LINES = "file_name string, received_at timestamp, line_no long, utc_time long, delay_seconds double"


def append_late_lines(spark: SparkSession, source: str, root: str, after_seconds: int = 86_400, max_files_per_trigger: int | None = None) -> None:
    """Append the lines that were posted long before they arrived, batch by batch, to the table in ``root``.

    Every delivery counts, repeated ones too. Running again with the same
    ``root`` goes on after the last finished batch; Spark's file sink publishes
    each batch once.
    """
    arrived = read_feed_stream(spark, source, max_files_per_trigger)
    late = posting_delays(arrived).where(F.col("delay") > after_seconds * 1_000_000)
    rows = late.select("file_name", "received_at", "line_no", "utc_time", (F.col("delay").cast("double") / 1e6).alias("delay_seconds"))
    root = root.rstrip("/")
    writer = rows.writeStream.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
    writer.format("parquet").start(f"{root}/late_lines").awaitTermination()


def read_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """The late lines so far; copies of a line, which can arrive in different batches, are one row."""
    return spark.read.schema(LATE_LINES).parquet(f"{root.rstrip('/')}/late_lines").dropDuplicates(["file_name", "received_at", "line_no"])
