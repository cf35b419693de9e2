"""Delivered feed lines: splitting, parsing, quarantine and redeliveries.

``tweet_feed_lines`` holds one row per line of a delivered file, keyed by
``(file_name, received_at, line_no)``; rows equal on that key are copies of
the same physical line. A file may be delivered more than once; only its
earliest delivery counts for loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.feed import feed_failure_reason, feed_fields, parsed_feed_columns, raw_feed_columns
from geotally.schema import TWEET_FIELDS

DELIVERY_KEY = ("file_name", "received_at")
LINE_KEY = ("file_name", "received_at", "line_no")


def split_feed_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``reason`` (null when valid)."""
    fields = feed_fields("line")
    return lines.withColumn("fields", fields).withColumn("reason", feed_failure_reason(F.col("fields")))


def parse_feed_lines(
    lines: DataFrame,
    on_malformed: str = "fail",
    keep: tuple[str, ...] = LINE_KEY,
) -> DataFrame:
    """Typed tweets from feed lines, carrying the ``keep`` columns.

    ``on_malformed='fail'`` raises on the first malformed line when the plan
    runs; ``'drop'`` skips malformed lines (see :func:`quarantine_feed_lines`
    for keeping them).
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    split = split_feed_lines(lines)
    if on_malformed == "drop":
        split = split.where(F.col("reason").isNull())
    else:
        failure = F.raise_error(
            F.concat(
                F.lit("malformed feed line ("),
                F.col("reason"),
                F.lit("): "),
                F.coalesce(F.col("file_name").cast("string"), F.lit("?")),
                F.lit(":"),
                F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
            )
        )
        split = split.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failure.cast("boolean")))
    return split.select(*keep, *parsed_feed_columns(F.col("fields")))


def quarantine_feed_lines(lines: DataFrame, keep: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Malformed lines, unchanged, with the first check they failed."""
    return split_feed_lines(lines).where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def raw_feed_lines(lines: DataFrame, keep: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Lines with at least 13 fields, every field kept as its original text."""
    fields = feed_fields("line")
    return (
        lines.withColumn("fields", fields)
        .where(F.size("fields") >= len(TWEET_FIELDS))
        .select(*keep, *raw_feed_columns(F.col("fields")))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line: rows equal on the line key are copies."""
    return lines.dropDuplicates(list(LINE_KEY))


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """``(file_name, received_at)`` of the first delivery of every file name."""
    return lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))


def first_delivery_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery; later redeliveries are dropped.

    The deliveries table has one row per file name, far smaller than the
    lines, so adaptive execution can broadcast it once it is measured.
    """
    return lines.join(earliest_deliveries(lines), list(DELIVERY_KEY), "left_semi")
