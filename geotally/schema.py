"""Column names and fixed schemas of the tweet tables.

A tweet line has 13 tab-separated fields in this order; the stored tweet
table adds a leading ``tweet_id``.
"""

from pyspark.sql import types as T

# The 13 fields of a tweet line, in file order.
TWEET_FIELDS = (
    "utc_time",
    "country_name",
    "country_code",
    "place_type",
    "place_name",
    "language",
    "username",
    "user_screen_name",
    "timezone_offset",
    "number_of_friends",
    "tweet_text",
    "latitude",
    "longitude",
)

# Fields that are free strings (everything but the numbers).
STRING_FIELDS = (
    "country_name",
    "country_code",
    "place_type",
    "place_name",
    "language",
    "username",
    "user_screen_name",
    "tweet_text",
)

_FIELD_TYPES = {
    "utc_time": T.LongType(),
    "timezone_offset": T.IntegerType(),
    "number_of_friends": T.IntegerType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
}

TWEET_SCHEMA = T.StructType(
    [T.StructField(name, _FIELD_TYPES.get(name, T.StringType()), True) for name in TWEET_FIELDS]
)

GEO_TWEETS_SCHEMA = T.StructType([T.StructField("tweet_id", T.LongType(), True)] + TWEET_SCHEMA.fields)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType(), True)])

QUERY_TEXTS_SCHEMA = T.StructType(
    [T.StructField("query_id", T.LongType(), True), T.StructField("text", T.StringType(), True)]
)

# Names of the stored tables in a folder of Parquet files.
GEO_TWEETS = "geo_tweets"
FEED_LINES = "tweet_feed_lines"
STOP_WORDS = "stop_words"
QUERY_TEXTS = "query_texts"
