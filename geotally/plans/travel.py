"""How accounts move between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators.cleaning import one_row_per_key
from geotally.operators.medians import exact_median
from geotally.sinks.tables import stored

_MS_PER_HOUR = 3_600_000
_FLOW = ("from_country_code", "from_place_name", "to_country_code", "to_place_name")


def trips(tweets: DataFrame) -> DataFrame:
    """``(username, from.., to.., gap)``: consecutive city tweets of an account in different cities, ``gap`` in ms.

    Tweets are put in order within an account's day. A day's first tweet follows
    the last one of the account's day before, found in a table with one row per
    account and day, so an account with a large share of the tweets is spread
    over its days.
    """
    cities = tweets.where(F.col("place_type") == "city").select("tweet_id", "username", "utc_time", "country_code", "place_name")
    stop = F.struct("utc_time", "tweet_id", "country_code", "place_name")
    day = F.floor(F.col("utc_time") / (24 * _MS_PER_HOUR))
    stops = one_row_per_key(cities).select("username", day.alias("day"), stop.alias("stop"))

    last = stops.groupBy("username", "day").agg(F.max("stop").alias("last"))
    earlier = last.select("username", "day", F.lag("last").over(Window.partitionBy("username").orderBy("day")).alias("earlier"))
    previous = F.lag("stop").over(Window.partitionBy("username", "day").orderBy("stop"))
    moves = stops.withColumn("previous", previous).join(earlier, ["username", "day"])
    moves = moves.select("username", F.coalesce("previous", "earlier").alias("a"), F.col("stop").alias("b"))
    return moves.where("a.country_code != b.country_code OR a.place_name != b.place_name").select(
        "username",
        F.col("a.country_code").alias("from_country_code"),
        F.col("a.place_name").alias("from_place_name"),
        F.col("b.country_code").alias("to_country_code"),
        F.col("b.place_name").alias("to_place_name"),
        (F.col("b.utc_time") - F.col("a.utc_time")).alias("gap"),
    )


def city_flows(tweets: DataFrame) -> DataFrame:
    """Trips, accounts and median hours of every origin and destination with a trip."""
    found = stored(trips(tweets), "trips")
    by_account = found.groupBy(*_FLOW, "username").agg(F.count(F.lit(1)).alias("trips"))
    counts = by_account.groupBy(*_FLOW).agg(F.sum("trips").alias("trip_count"), F.count(F.lit(1)).alias("user_count"))
    hours = exact_median(found, _FLOW, "gap", width=_MS_PER_HOUR)
    return counts.join(hours, list(_FLOW)).select(
        *_FLOW, "trip_count", "user_count", (F.col("median") / _MS_PER_HOUR).alias("median_hours")
    )
