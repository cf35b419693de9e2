"""The stored tables, read from Parquet with fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.schema import (
    FEED_LINE_SCHEMA,
    FEED_LINES,
    GEO_TWEETS,
    GEO_TWEETS_SCHEMA,
    QUERY_TEXTS,
    QUERY_TEXTS_SCHEMA,
    STOP_WORDS,
    STOP_WORDS_SCHEMA,
)

_SCHEMAS = {
    GEO_TWEETS: GEO_TWEETS_SCHEMA,
    FEED_LINES: FEED_LINE_SCHEMA,
    STOP_WORDS: STOP_WORDS_SCHEMA,
    QUERY_TEXTS: QUERY_TEXTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables get their fixed schema."""
    reader = spark.read
    schema = schema or _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_geo_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GEO_TWEETS)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STOP_WORDS)


def read_query_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUERY_TEXTS)


def stop_word_list(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words with edge white space (spaces, tabs, CR, LF) removed.

    Case is kept, so ``The`` never matches the lower-cased token ``the``; a
    blank line yields ``''``, which makes the empty token a stop word.
    """
    word = F.regexp_replace(F.coalesce(F.col(column), F.lit("")), r"^\s+|\s+$", "")
    return stop_words.select(word.alias("word")).distinct()
