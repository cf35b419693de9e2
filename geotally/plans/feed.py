"""Delivered feed files: parsing, validation reports, merging and loading.

Loading is resumable and exactly-once without deleting anything. Each load
has a number and a fresh attempt id; its tweets and quarantined lines are
written under ``load_id=<n>/attempt=<id>`` folders, and the load becomes
visible only when its delivered files are recorded in the ``loaded_files``
log, which is written last. Readers keep the rows of recorded attempts, so
an attempt cut short by a failure is never seen and is simply redone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from geotally.schema import TWEET_FIELDS
from geotally.sources.feed import (
    DELIVERY_KEY,
    LINE_KEY,
    distinct_lines,
    earliest_deliveries,
    parse_feed_lines,
    quarantine_feed_lines,
    split_feed_lines,
)

LOADED_COLUMNS = ("file_name", "line_no", *TWEET_FIELDS)


def tsv_ingest(feed_lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Typed tweets of every delivered line, keyed by file, delivery and line."""
    return parse_feed_lines(distinct_lines(feed_lines), on_malformed)


def feed_quarantine(feed_lines: DataFrame) -> DataFrame:
    """Malformed delivered lines with the first reason they failed."""
    return quarantine_feed_lines(distinct_lines(feed_lines))


def route_feed_lines(feed_lines: DataFrame, tweets_path: str, quarantine_path: str) -> None:
    """Write valid lines as typed tweets and malformed lines to their own table.

    Both tables are new folders; every delivered line lands in exactly one.
    """
    lines = distinct_lines(feed_lines)
    parse_feed_lines(lines, "drop").write.mode("errorifexists").parquet(tweets_path)
    quarantine_feed_lines(lines).write.mode("errorifexists").parquet(quarantine_path)


def feed_validation_report(feed_lines: DataFrame, late_after_ms: int = 86_400_000) -> DataFrame:
    """Per delivery: lines, valid and malformed lines, valid time range and late lines.

    A valid line is late when its time is more than ``late_after_ms`` before
    the delivery arrived.
    """
    split = split_feed_lines(feed_lines)
    valid = F.col("reason").isNull()
    utc = F.when(valid, F.btrim(F.get(F.col("fields"), 0), F.lit(" \r")).try_cast("long"))
    late = valid & (utc < F.unix_millis("received_at") - late_after_ms)
    return split.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(valid).alias("valid_count"),
        F.count_if(~valid).alias("invalid_count"),
        F.min(utc).alias("min_utc_time"),
        F.max(utc).alias("max_utc_time"),
        F.count_if(late).alias("late_count"),
    )


def posting_delays(feed_lines: DataFrame) -> DataFrame:
    """Valid lines with ``utc_time``, their posting time, and ``delay``, the microseconds until they arrived."""
    valid = split_feed_lines(feed_lines).where(F.col("reason").isNull())
    utc = F.btrim(F.get(F.col("fields"), 0), F.lit(" \r")).cast("long")
    wide = F.unix_micros("received_at").cast("decimal(38,0)") - utc.cast("decimal(38,0)") * 1000
    return valid.select(*DELIVERY_KEY, "line_no", utc.alias("utc_time"), wide.alias("delay"))


def feed_delay_per_day(feed_lines: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Valid lines per UTC day of arrival and exact percentiles of their delay in seconds.

    A percentile is the smallest delay that at least so many percent of the
    day's lines don't exceed. Equal delays are counted first. The counts per
    minute of delay tell in which minute a percentile lies; only that minute's
    values are put in order, so a busy day never ends in one task.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    delays = posting_delays(distinct_lines(feed_lines)).select(day.alias("arrival_day"), "delay")
    counts = delays.groupBy("arrival_day", "delay").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("minute", F.floor(F.col("delay") / 60_000_000))

    up_to = Window.partitionBy("arrival_day").orderBy("minute")
    minutes = counts.groupBy("arrival_day", "minute").agg(F.sum("n").alias("n"))
    minutes = minutes.withColumn("before", F.sum("n").over(up_to) - F.col("n"))
    minutes = minutes.withColumn("total", F.sum("n").over(Window.partitionBy("arrival_day")))
    wanted = F.array(*(F.struct(F.lit(p).alias("percent"), F.ceil(F.col("total") * p / F.lit(100)).alias("rank")) for p in percents))
    wanted = minutes.withColumn("wanted", F.explode(wanted)).where("wanted.rank > before AND wanted.rank <= before + n").drop("n")

    within = Window.partitionBy("arrival_day", "minute", "wanted.percent").orderBy("delay")
    ranked = counts.join(wanted, ["arrival_day", "minute"]).withColumn("reached", F.col("before") + F.sum("n").over(within))
    first = [
        (F.min(F.when((F.col("wanted.percent") == p) & (F.col("reached") >= F.col("wanted.rank")), F.col("delay"))).cast("double") / 1e6).alias(
            f"p{p}_seconds"
        )
        for p in percents
    ]
    return ranked.groupBy("arrival_day").agg(F.max("total").alias("valid_count"), *first)


def merge_into_tweets(tweets: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Distinct 13-column tweets over the tweet table and the valid feed lines.

    Null equals null, so repeated rows, repeated lines and redelivered files
    add nothing, and merging the result again changes nothing.
    """
    feed = parse_feed_lines(feed_lines, "drop", keep=()).select(*TWEET_FIELDS)
    return tweets.select(*TWEET_FIELDS).unionByName(feed).distinct()


# Loading -----------------------------------------------------------------


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("tweets", "quarantine", "loaded_files")}


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of recorded deliveries ``(file_name, received_at, load_id, attempt)``."""
    return read_if_present(spark, _paths(root)["loaded_files"])


def _committed(spark: SparkSession, root: str, table: str, log: DataFrame | None = None) -> DataFrame | None:
    log = loaded_files(spark, root) if log is None else log
    rows = None if log is None else read_if_present(spark, f"{root.rstrip('/')}/{table}")
    if rows is None:
        return None
    # A file's earliest delivery may be loaded after a later one: which of them counts is decided here.
    counted = log.join(earliest_deliveries(log), list(DELIVERY_KEY), "left_semi")
    return rows.join(counted, ["load_id", "attempt", *DELIVERY_KEY], "left_semi")


def read_loaded_tweets(spark: SparkSession, root: str) -> DataFrame | None:
    """The loaded tweet table: rows of recorded loads only."""
    t = _committed(spark, root, "tweets")
    return None if t is None else t.select(*LOADED_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Malformed lines of recorded loads."""
    q = _committed(spark, root, "quarantine")
    return None if q is None else q.select("file_name", "received_at", "line_no", "line", "reason")


def pending_deliveries(spark: SparkSession, feed_lines: DataFrame, root: str, in_parts: bool = False) -> DataFrame:
    """The earliest delivery of each file name, unless the log has one that is as early.

    So a delivery that turns up after a later one of its name is still loaded,
    and takes its place. With ``in_parts`` the lines of a delivery may arrive bit by
    bit: a recorded delivery is taken again when more of it comes.
    """
    first, log = earliest_deliveries(feed_lines), loaded_files(spark, root)
    if log is None:
        return first
    seen = earliest_deliveries(log).withColumnRenamed("received_at", "seen_at")
    earlier = F.col("received_at") <= F.col("seen_at") if in_parts else F.col("received_at") < F.col("seen_at")
    return first.join(seen, "file_name", "left").where(F.col("seen_at").isNull() | earlier).select(*DELIVERY_KEY)


def without_loaded_lines(spark: SparkSession, lines: DataFrame, root: str, deliveries: DataFrame) -> DataFrame:
    """``lines`` without those that earlier loads of the same deliveries hold.

    Only the loads that recorded one of the deliveries are read.
    """
    log = loaded_files(spark, root)
    log = None if log is None else log.join(deliveries, list(DELIVERY_KEY), "left_semi")
    if log is None or log.isEmpty():
        return lines
    for table in ("tweets", "quarantine"):
        held = _committed(spark, root, table, log)
        if held is not None:
            lines = lines.join(held.select(*LINE_KEY), list(LINE_KEY), "left_anti")
    return lines


def load_deliveries(
    spark: SparkSession,
    feed_lines: DataFrame,
    root: str,
    load_id: int,
    deliveries: DataFrame,
    derived: dict | None = None,
    in_parts: bool = False,
) -> None:
    """Load the lines of ``deliveries`` as load ``load_id`` and record it.

    Valid lines go to ``tweets``, malformed ones to ``quarantine``; each entry
    of ``derived`` maps a name to a function of the loaded tweets whose result,
    with the delivery of each row, is written under ``derived/<name>`` with the same load and attempt. The
    ``loaded_files`` record is written last and publishes the whole load. With
    ``in_parts``, lines that an earlier load of a delivery holds are skipped.
    """
    paths = _paths(root)
    attempt = f"a{uuid.uuid4().hex}"
    deliveries = deliveries.select(*DELIVERY_KEY).persist()
    lines = distinct_lines(feed_lines).join(deliveries, list(DELIVERY_KEY), "left_semi")
    if in_parts:
        lines = without_loaded_lines(spark, lines, root, deliveries)
    tweets = parse_feed_lines(lines, "drop", LINE_KEY)
    # Rows go into the folder of their own load and attempt.
    out = f"load_id={load_id}/attempt={attempt}"
    tweets.write.mode("errorifexists").parquet(f"{paths['tweets']}/{out}")
    quarantine_feed_lines(lines, LINE_KEY).write.mode("errorifexists").parquet(f"{paths['quarantine']}/{out}")
    for name, build in (derived or {}).items():
        loaded = spark.read.parquet(f"{paths['tweets']}/{out}")
        build(loaded).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/derived/{name}/{out}")
    deliveries.write.mode("errorifexists").parquet(f"{paths['loaded_files']}/{out}")
    deliveries.unpersist()


def next_load_id(spark: SparkSession, root: str) -> int:
    log = loaded_files(spark, root)
    if log is None:
        return 0
    last = log.agg(F.max("load_id")).first()[0]
    return 0 if last is None else int(last) + 1


def load_new_feed_files(
    spark: SparkSession, feed_lines: DataFrame, root: str, max_files: int | None = None
) -> int:
    """Load the earliest delivery of every file name, if it isn't loaded yet.

    Deliveries are taken in arrival order; ``max_files`` caps how many are
    taken by this run, so a large backlog can be loaded in steps. Running
    again after a stop resumes where the last recorded load ended. Returns
    the load number used.
    """
    pending = pending_deliveries(spark, feed_lines, root)
    if max_files is not None:
        pending = pending.orderBy("received_at", "file_name").limit(max_files)
    load_id = next_load_id(spark, root)
    load_deliveries(spark, feed_lines, root, load_id, pending)
    return load_id
