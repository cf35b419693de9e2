"""Expected activity of the countries, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.cleaning import one_row_per_key, with_blank_strings
from geotally.sinks.tables import stored

_HOURS_PER_WEEK = 168


def activity_forecast(tweets: DataFrame, weeks: int = 4) -> DataFrame:
    """``(country_name, hour_start, expected_count)`` for the seven UTC days before that of the latest tweet.

    Learns from the tweets before those days only. What is expected is the
    country's mean for the hour of the day over the last ``weeks`` weeks, fewer
    if the tweets don't reach back so far, times the weekday's share of all
    tweets relative to an average day. Single counts are mostly chance, so
    hours are pooled over days and weekdays over countries. A country seen only
    before those weeks is expected to stay silent.
    """
    rows = one_row_per_key(with_blank_strings(tweets.select("tweet_id", "utc_time", "country_name")))
    hour = F.floor(F.col("utc_time") / 3_600_000).alias("hour")
    hours = stored(rows.groupBy("country_name", hour).agg(F.count(F.lit(1)).alias("n")), "hourly-counts")
    first, latest = hours.agg(F.min("hour"), F.max("hour")).first()
    start = (latest // 24 - 7) * 24 if latest is not None else 0
    weeks = max(1, min(weeks, (start - first) // _HOURS_PER_WEEK)) if latest is not None else 1

    known = hours.where(F.col("hour") < start)
    recent = known.where(F.col("hour") >= start - weeks * _HOURS_PER_WEEK)
    hour_of_day, weekday = F.pmod("hour", F.lit(24)), F.pmod(F.floor(F.col("hour") / 24), F.lit(7))
    means = recent.groupBy("country_name", hour_of_day.alias("hour_of_day")).agg((F.sum("n") / (7 * weeks)).alias("mean"))
    # One row, with the counts of all seven weekdays.
    by_weekday = recent.agg(F.sum("n").alias("all"), *(F.sum(F.when(weekday == d, F.col("n")).otherwise(0)).alias(str(d)) for d in range(7))).first()
    factors = F.array(*(F.lit(7 * by_weekday[str(d)] / by_weekday["all"] if by_weekday["all"] else 1.0) for d in range(7)))

    ahead = known.select("country_name").distinct().withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + _HOURS_PER_WEEK - 1))))
    expected = F.coalesce("mean", F.lit(0.0)) * F.get(factors, weekday.cast("int"))
    return ahead.withColumn("hour_of_day", hour_of_day).join(means, ["country_name", "hour_of_day"], "left").select(
        "country_name", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), expected.alias("expected_count")
    )
