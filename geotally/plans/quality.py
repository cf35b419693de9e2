"""Data quality checks and de-duplication of the tweet table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.cleaning import one_row_per_key


def duplicate_tweets_report(tweets: DataFrame) -> DataFrame:
    """Tweet ids delivered more than once, with their number of copies."""
    return tweets.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def tweet_dedup(tweets: DataFrame) -> DataFrame:
    """One row per tweet id, columns unchanged (copies of an id are equal)."""
    return one_row_per_key(tweets)


def coordinate_validation(tweets: DataFrame) -> DataFrame:
    """Distinct tweets whose coordinates are missing or out of range.

    ``missing`` when either coordinate is null, else ``out_of_range`` when
    latitude is outside [-90, 90] or longitude outside [-180, 180].
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    issue = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
    )
    flagged = tweets.select("tweet_id", issue.alias("issue")).where(F.col("issue").isNotNull())
    return one_row_per_key(flagged)


def column_distinct_counts(tweets: DataFrame) -> DataFrame:
    """Distinct non-null values and null rows of every column, one row per column.

    Each column is read and counted by itself, so a task holds the distinct
    values of one column and never those of all together.
    """
    result = None
    for name in tweets.columns:
        value = F.col(f"`{name}`")
        values = tweets.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        counts = values.agg(
            F.lit(name).alias("column_name"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        )
        result = counts if result is None else result.unionByName(counts)
    return result
