"""Report jobs over the stored tweet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.sampling import bernoulli_sample as _bernoulli
from geotally.operators.sampling import hash_sample
from geotally.plans import activity, forecast, places, quality, summary, topics, travel, words
from geotally.session import new_output_dir
from geotally.sinks.tsv import read_tsv_report, write_tsv
from geotally.sources.tables import read_feed_lines, read_geo_tweets, read_stop_words, stop_word_list


def _written(spark: SparkSession, name: str, report: DataFrame, order: list | None = None) -> DataFrame:
    """Write a report as one TSV file in a new folder; return its rows read back."""
    path = new_output_dir(spark, name)
    write_tsv(report, path, order_by=order, escape=True)
    return read_tsv_report(spark, path, report.schema, order, escape=True)


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_geo_tweets(spark, tables_dir)


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_word_list(read_stop_words(spark, tables_dir))


# Summaries
def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row summary, written as a TSV report."""
    return _written(spark, "dataset-summary", summary.dataset_summary(_tweets(spark, tables_dir)))


def dataset_summary_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary over valid raw feed lines, as the original text reports printed it."""
    return summary.dataset_summary_compat(read_feed_lines(spark, tables_dir))


def summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-row summary laid out as ``(position, metric, value)``, one metric per row."""
    return summary.summary_rows(summary.dataset_summary(_tweets(spark, tables_dir)))


def sql_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL summary over the ``tweets`` view, written as a TSV report."""
    return _written(spark, "sql-summary", summary.sql_summary(_tweets(spark, tables_dir)))


def summary_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset summary computed separately for every country name."""
    return summary.summary_per_country(_tweets(spark, tables_dir))


def sampled_dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset summary over the repeatable one-tenth hash sample of tweet ids."""
    return summary.sampled_dataset_summary(_tweets(spark, tables_dir))


def approx_distinct_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count with HyperLogLog++ estimates of the distinct counts."""
    return summary.approx_distinct_summary(_tweets(spark, tables_dir))


# Places
def tweets_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per country, written in report order as a TSV report."""
    order = [F.col("tweet_count").desc(), F.col("country_name").asc()]
    return _written(spark, "tweets-per-country", places.tweets_per_country(_tweets(spark, tables_dir)), order)


def active_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with more than ``more_than`` tweets, with their counts."""
    return places.active_countries(_tweets(spark, tables_dir))


def country_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country centroids, written as a TSV report."""
    return _written(spark, "country-centroids", places.country_centroids(_tweets(spark, tables_dir)))


def bounding_box_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric minimum and maximum latitude and longitude of every country."""
    return places.bounding_box_per_country(_tweets(spark, tables_dir))


def users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct usernames per country; a user counts in every country used."""
    return places.users_per_country(_tweets(spark, tables_dir))


def approx_users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct users of every country."""
    return places.approx_users_per_country(_tweets(spark, tables_dir))


def tweets_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per US city, written in report order as a TSV report."""
    order = [F.col("tweet_count").desc(), F.col("place_name").asc()]
    return _written(spark, "tweets-per-city", places.tweets_per_city(_tweets(spark, tables_dir)), order)


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` busiest cities of one country, ``city_rank`` 1..k."""
    return places.top_cities(_tweets(spark, tables_dir))


def tweets_per_city_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per (country code, city) for every country."""
    return places.tweets_per_city_by_country(_tweets(spark, tables_dir))


def top_cities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` busiest cities of every country code."""
    return places.top_cities_per_country(_tweets(spark, tables_dir))


def city_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position of every (country code, city) with more than ``more_than`` rows."""
    return places.city_centroids(_tweets(spark, tables_dir))


def tweets_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per language code, busiest first."""
    return places.tweets_per_language(_tweets(spark, tables_dir))


def tweets_per_place_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per place type, busiest first."""
    return places.tweets_per_place_type(_tweets(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` accounts with the most tweets, ``user_rank`` 1..k."""
    return places.top_users(_tweets(spark, tables_dir))


def place_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names used with more than one (country code, place type) pair."""
    return places.place_name_collisions(_tweets(spark, tables_dir))


def country_code_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes that appear with more than one country name."""
    return places.country_code_consistency(_tweets(spark, tables_dir))


# Time of day
def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per (country, local hour), ordered by country then hour."""
    return activity.hourly_activity(_tweets(spark, tables_dir))


def peak_hour_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest local hour of every country, written as a TSV report."""
    return _written(spark, "peak-hour-per-country", activity.peak_hour_per_country(_tweets(spark, tables_dir)))


def peak_hours_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every busiest local hour of every country, all tied hours kept."""
    return activity.peak_hours_with_ties(_tweets(spark, tables_dir))


def hourly_share_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each local hour's share of its country's counted tweets."""
    return activity.hourly_share_per_country(_tweets(spark, tables_dir))


def peak_hour_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest local hour of every city of one country; earliest hour on a tie."""
    return activity.peak_hour_per_city(_tweets(spark, tables_dir))


def tweets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per country and UTC calendar day, ordered by country then day."""
    return activity.tweets_per_day(_tweets(spark, tables_dir))


def activity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets expected of every country in each hour of the last full week, from the weeks before."""
    return forecast.activity_forecast(_tweets(spark, tables_dir))


def local_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(tweet_id, local_hour)`` once per tweet id; null without an offset."""
    return activity.local_hours(_tweets(spark, tables_dir))


# Words
def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US word counts, written in report order as a TSV report."""
    order = [F.col("word_count").desc(), F.col("word").asc()]
    report = words.word_frequencies(_tweets(spark, tables_dir), _stop(spark, tables_dir))
    return _written(spark, "word-frequencies", report, order)


def top_words_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top words of the busiest US cities, written as a TSV report."""
    report = words.top_words_per_city(_tweets(spark, tables_dir), _stop(spark, tables_dir))
    return _written(spark, "top-words-per-city", report, ["place_name", "word_rank"])


def top_words_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`top_words_per_city` with one row per city and its ranked word list."""
    return words.top_words_nested(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def top_words_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``words`` commonest words of every country name."""
    return words.top_words_per_country(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def top_words_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``words`` commonest words of every language code."""
    return words.top_words_per_language(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def place_word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word in every place name (all places)."""
    return words.place_word_occurrences(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def tweet_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(tweet_id, position, word)`` for every token of every distinct tweet."""
    return words.tweet_tokens(_tweets(spark, tables_dir))


def filtered_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every distinct tweet without short tokens and stop words."""
    return words.filtered_tokens(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def distinct_tweet_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted set of distinct tokens of every distinct tweet."""
    return words.distinct_tweet_tokens(_tweets(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, the number of distinct tweets whose text contains it."""
    return words.word_document_frequency(_tweets(spark, tables_dir))


def vocabulary_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens and total token occurrences of every country."""
    return words.vocabulary_per_country(_tweets(spark, tables_dir))


def stop_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of token occurrences that are stop words, per country."""
    return words.stop_word_share(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of :func:`word_frequencies`, without counting the rare ones."""
    return words.approx_top_words(read_geo_tweets(spark, tables_dir), _stop(spark, tables_dir))


def distinctive_words_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that tell each place's tweets from all others."""
    return words.distinctive_words_per_place(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def trending_words_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that each country suddenly uses more, day by day."""
    return words.trending_words_per_country(_tweets(spark, tables_dir), _stop(spark, tables_dir))


def tweet_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every tweet with words of its own; the topics' typical words are stored too."""
    return topics.tweet_topics(_tweets(spark, tables_dir), _stop(spark, tables_dir), new_output_dir(spark, "typical-words"))


def user_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country each account tweets from most, with its share."""
    return places.user_home_country(_tweets(spark, tables_dir))


def city_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts move from which city to which, and how long they take."""
    return travel.city_flows(_tweets(spark, tables_dir))


def stop_word_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word list: distinct words with edge white space removed, case kept."""
    return _stop(spark, tables_dir)


# Quality and sampling
def duplicate_tweets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet ids delivered more than once, with their number of copies."""
    return quality.duplicate_tweets_report(_tweets(spark, tables_dir))


def coordinate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tweets whose coordinates are missing or out of range."""
    return quality.coordinate_validation(_tweets(spark, tables_dir))


def column_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null values and null rows of every column, one row per column."""
    return quality.column_distinct_counts(_tweets(spark, tables_dir))


def seeded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About a tenth of the tweets, chosen by a hash of the tweet id: repeatable under any partitioning."""
    return hash_sample(_tweets(spark, tables_dir))


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tweet row kept independently with probability one tenth (seeded)."""
    return _bernoulli(_tweets(spark, tables_dir))
