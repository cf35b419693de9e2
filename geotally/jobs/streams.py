"""Streaming jobs: the feed table read as a stream of arriving lines.

Each job runs the ingest stream until the available input is processed and
returns its running result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import naive_bayes as nb
from geotally.plans.classifier import fit_place_model
from geotally.plans.feed import read_loaded_tweets
from geotally.schema import FEED_LINES
from geotally.session import new_output_dir
from geotally.sources.tables import read_geo_tweets, read_stop_words, stop_word_list, table_path
from geotally.streaming import feed_stream as fs


def _run(spark: SparkSession, tables_dir: str, name: str, derived: dict) -> str:
    root = new_output_dir(spark, name)
    fs.run_feed_stream(spark, table_path(tables_dir, FEED_LINES), root, derived)
    return root


def _arrived(result: DataFrame | None) -> DataFrame:
    """The running result; an error if the stream found no feed lines at all."""
    if result is None:
        raise RuntimeError("the stream has read no feed lines: the table is missing or has no files")
    return result


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the arriving feed into a typed tweet table, each file's first delivery once."""
    root = _run(spark, tables_dir, "stream-ingest", {})
    return _arrived(read_loaded_tweets(spark, root))


def stream_tweets_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running tweet count per country over the arriving feed."""
    root = _run(spark, tables_dir, "stream-countries", {"country_counts": fs.country_counts})
    return _arrived(fs.running_total(spark, root, "country_counts", ["country_name"], "tweet_count"))


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running tweets per country and local hour over the arriving feed."""
    root = _run(spark, tables_dir, "stream-hours", {"hourly_counts": fs.hourly_counts})
    return _arrived(fs.running_total(spark, root, "hourly_counts", ["country_name", "local_hour"], "tweet_count"))


def stream_tweets_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running tweet count per US city over the arriving feed."""
    root = _run(spark, tables_dir, "stream-cities", {"city_counts": fs.city_counts})
    return _arrived(fs.running_total(spark, root, "city_counts", ["place_name"], "tweet_count"))


def stream_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest US cities over the arriving feed."""
    root = _run(spark, tables_dir, "stream-top-cities", {"city_counts": fs.city_counts})
    return _arrived(fs.running_top(spark, root, "city_counts", "place_name", "tweet_count", 5, "city_rank"))


def stream_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running US word counts over the arriving feed, stop words removed."""
    stop = stop_word_list(read_stop_words(spark, tables_dir))
    root = _run(spark, tables_dir, "stream-words", {"word_counts": fs.word_counts(stop)})
    return _arrived(fs.running_total(spark, root, "word_counts", ["word"], "word_count"))


def stream_dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running dataset summary over the arriving feed."""
    root = _run(
        spark, tables_dir, "stream-summary",
        {"summary_parts": fs.summary_parts, "distinct_values": fs.distinct_values},
    )
    return _arrived(fs.running_summary(spark, root))


def stream_classify_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the place model once, store it, and classify every arriving tweet with it."""
    model_dir = new_output_dir(spark, "stream-model")
    nb.save(fit_place_model(read_geo_tweets(spark, tables_dir)), model_dir)
    model = nb.load(spark, model_dir)
    root = _run(spark, tables_dir, "stream-classify", {"place_winners": fs.place_winners(model)})
    deltas = _arrived(fs.read_deltas(spark, root, "place_winners"))
    return deltas.select("file_name", "line_no", "place_name", "log_score")


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each arriving delivery that were posted more than a day before it arrived."""
    root = new_output_dir(spark, "stream-late-lines")
    fs.append_late_lines(spark, table_path(tables_dir, FEED_LINES), root)
    return fs.read_late_lines(spark, root)
