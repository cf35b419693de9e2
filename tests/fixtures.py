"""Small hand-made tweet tables with known answers.

All names, users and texts here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.schema import GEO_TWEETS_SCHEMA

# (copies, utc_time, country_name, country_code, place_type, place_name, language,
#  username, user_screen_name, timezone_offset, number_of_friends, tweet_text, latitude, longitude)
REPORT_ROWS = [
    (6, 1704067200000, "United States", "US", "city", "Austin, TX", "en", "ann", "Ann", -21600, 10, "The BIG big tacos", 30.25, -97.75),
    (5, 1704103200000, "United States", "US", "city", "Boston, MA", "en", "bob", "Bob", -18000, 20, "go  go sox,", 42.5, -71.0),
    (1, 1704106800000, "United States", "US", "admin", "Austin, TX", "es", "ann", "Ann", -21600, 10, '"hola x', 9.5, -100.5),
    (10, 1704067200000, "Ireland", "IE", "city", "Dublin", "en", "cat", "Cat", 0, 30, "rain", 53.25, -6.25),
    (11, 1704133800000, "India", "IN", "city", "Pune", "hi", "dev", "Dev", 19800, 40, "chai time", 18.5, 73.75),
    (1, 1704070799999, "", "", "country", "Sea", "und", "eve", "Eve", 0, 0, "", -0.5, -0.25),
    (1, 1704067200000, "Chile", "CL", "city", "Santiago", "es", "fay", "Fay", -10800, 50, "sol", -33.5, -70.5),
]

# (place_name, tweet_text) of the classifier's training tweets.
CLASSIFIER_ROWS = [
    ("A", "red fish"),
    ("A", "Red red boat"),
    ("A", "blue fish"),
    ("A", "old boat"),
    ("B", "red sky"),
    ("B", "red sea"),
    ("C", "blue sky"),
    ("C", "green  sea"),
]


def tweets(spark: SparkSession, rows=REPORT_ROWS) -> DataFrame:
    """Expand ``(copies, *fields)`` rows into a geo_tweets table; copies share an id."""
    out = []
    for i, (copies, *fields) in enumerate(rows):
        out.extend([(1000 + i, *fields)] * copies)
    return spark.createDataFrame(out, GEO_TWEETS_SCHEMA)


def classifier_tweets(spark: SparkSession) -> DataFrame:
    rows = [
        (i, 0, "", "", "city", place, "en", "u", "U", 0, 0, text, 0.0, 0.0)
        for i, (place, text) in enumerate(CLASSIFIER_ROWS)
    ]
    return spark.createDataFrame(rows, GEO_TWEETS_SCHEMA)


def stop_words(spark: SparkSession, words=("the",)) -> DataFrame:
    return spark.createDataFrame([(w,) for w in words], "word string")


def queries(spark: SparkSession, texts) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "query_id long, text string")
