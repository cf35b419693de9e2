"""Map jobs over the stored tweet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.plans import maps
from geotally.sources.tables import read_geo_tweets


def nearest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest city of every tweet that names a landmark, region or country."""
    return maps.nearest_city(read_geo_tweets(spark, tables_dir))


def tweet_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of dense activity on the map."""
    return maps.tweet_hotspots(read_geo_tweets(spark, tables_dir))


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets and accounts per web map tile at every zoom."""
    return maps.map_tiles(read_geo_tweets(spark, tables_dir))
