"""Where people tweet: countries, cities, languages, users and centroids.

Counts are hash aggregates with map-side combining, so a country holding
half the rows or a city holding a tenth costs no more than any other key.
Centroids are plain arithmetic means of the coordinates (no spherical
correction), matching the established reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.operators.cleaning import with_blank_strings
from geotally.operators.ranking import busiest_first, count_by, top_k, top_k_per_group


def tweets_per_country(tweets: DataFrame) -> DataFrame:
    """Tweets per country name, busiest first, names in code-point order on ties."""
    counts = count_by(with_blank_strings(tweets), ["country_name"])
    return busiest_first(counts, "tweet_count", "country_name")


def active_countries(tweets: DataFrame, more_than: int = 10) -> DataFrame:
    """Countries with more than ``more_than`` tweets, with their counts."""
    return count_by(with_blank_strings(tweets), ["country_name"]).where(F.col("tweet_count") > more_than)


def country_centroids(tweets: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean latitude and longitude of every country with more than ``more_than`` rows.

    The row count includes rows without coordinates; the means skip them.
    """
    t = with_blank_strings(tweets)
    return (
        t.groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
        .where(F.col("n") > more_than)
        .drop("n")
    )


def bounding_box_per_country(tweets: DataFrame) -> DataFrame:
    """Numeric minimum and maximum latitude and longitude of every country."""
    t = with_blank_strings(tweets)
    return t.groupBy("country_name").agg(
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )


def users_per_country(tweets: DataFrame) -> DataFrame:
    """Distinct usernames per country; a user counts in every country used."""
    t = with_blank_strings(tweets)
    return t.groupBy("country_name").agg(F.count_distinct("username").alias("user_count"))


def approx_users_per_country(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct users of every country."""
    t = with_blank_strings(tweets)
    return t.groupBy("country_name").agg(F.approx_count_distinct("username", rsd).cast("double").alias("approx_users"))


def us_cities(tweets: DataFrame, country_code: str = "US", place_type: str = "city") -> DataFrame:
    """Rows of one country code and place type (exact, case-sensitive match)."""
    return tweets.where((F.col("country_code") == country_code) & (F.col("place_type") == place_type))


def tweets_per_city(tweets: DataFrame, country_code: str = "US", place_type: str = "city") -> DataFrame:
    """Tweets per city of one country, busiest first, no limit."""
    counts = count_by(us_cities(tweets, country_code, place_type), ["place_name"])
    return busiest_first(counts, "tweet_count", "place_name")


def top_cities(tweets: DataFrame, k: int = 5, country_code: str = "US", place_type: str = "city") -> DataFrame:
    """The ``k`` busiest cities of one country, ``city_rank`` 1..k."""
    counts = count_by(us_cities(tweets, country_code, place_type), ["place_name"])
    return top_k(counts, k, "tweet_count", "place_name", "city_rank").select("city_rank", "place_name", "tweet_count")


def _cities(tweets: DataFrame) -> DataFrame:
    return with_blank_strings(tweets.where(F.col("place_type") == "city"))


def tweets_per_city_by_country(tweets: DataFrame) -> DataFrame:
    """Tweets per (country code, city) for every country."""
    counts = count_by(_cities(tweets), ["country_code", "place_name"])
    return counts.orderBy("country_code", F.col("tweet_count").desc(), "place_name")


def top_cities_per_country(tweets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest cities of every country code."""
    counts = count_by(_cities(tweets), ["country_code", "place_name"])
    ranked = top_k_per_group(
        counts, ["country_code"], k, [F.col("tweet_count").desc(), F.col("place_name").asc()], "city_rank"
    )
    return ranked.select("country_code", "city_rank", "place_name", "tweet_count")


def city_centroids(tweets: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean position of every (country code, city) with more than ``more_than`` rows."""
    return (
        _cities(tweets)
        .groupBy("country_code", "place_name")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
        .where(F.col("n") > more_than)
        .drop("n")
    )


def tweets_per_language(tweets: DataFrame) -> DataFrame:
    """Tweets per language code, busiest first."""
    return busiest_first(count_by(with_blank_strings(tweets), ["language"]), "tweet_count", "language")


def tweets_per_place_type(tweets: DataFrame) -> DataFrame:
    """Tweets per place type, busiest first."""
    return busiest_first(count_by(with_blank_strings(tweets), ["place_type"]), "tweet_count", "place_type")


def top_users(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most tweets, ``user_rank`` 1..k."""
    counts = count_by(with_blank_strings(tweets), ["username"])
    return top_k(counts, k, "tweet_count", "username", "user_rank").select("user_rank", "username", "tweet_count")


def _variants(tweets: DataFrame, key: str, variant: list[str], name: str) -> DataFrame:
    # Two-level aggregate: rows per (key, variant), then variants and rows per key.
    per_variant = count_by(with_blank_strings(tweets), [key, *variant], "rows")
    return (
        per_variant.groupBy(key)
        .agg(F.count(F.lit(1)).alias(name), F.sum("rows").alias("tweet_count"))
        .where(F.col(name) >= 2)
    )


def place_name_collisions(tweets: DataFrame) -> DataFrame:
    """Place names used with more than one (country code, place type) pair.

    Joins on the name alone merge these places, so they are worth knowing.
    """
    return _variants(tweets, "place_name", ["country_code", "place_type"], "variant_count")


def country_code_consistency(tweets: DataFrame) -> DataFrame:
    """Country codes that appear with more than one country name."""
    return _variants(tweets, "country_code", ["country_name"], "name_count")


def user_home_country(tweets: DataFrame) -> DataFrame:
    """The country each account tweets from most, and its share of the account's tweets.

    Of equally frequent countries the first by name is taken.
    """
    counts = count_by(with_blank_strings(tweets), ["username", "country_name"])
    best = F.min(F.struct(-F.col("tweet_count"), "country_name")).alias("best")
    homes = counts.groupBy("username").agg(best, F.max("tweet_count").alias("tweet_count"), F.sum("tweet_count").alias("total"))
    return homes.select("username", "best.country_name", "tweet_count", (F.col("tweet_count") / F.col("total")).alias("share"))
