"""Approximate jobs stay inside their error bounds; plans have the intended shape."""

import contextlib
import io
import math
import re

import pytest

from geotally.jobs import reports
from geotally.operators.sampling import hash_sample
from geotally.plans import places, quality, words
from tests.conftest import data_dir

FOLDER = "sf0.01"


def test_approx_top_words_bounds(spark):
    tables = data_dir(FOLDER)
    exact = {r.word: r.word_count for r in reports.word_frequencies(spark, tables).collect()}
    total = sum(exact.values())
    got = {r.word: r.word_count for r in reports.approx_top_words(spark, tables).collect()}
    for word, count in exact.items():
        if count >= 0.001 * total:
            assert word in got
    for word, count in got.items():
        assert exact[word] >= 0.0009 * total
        assert exact[word] - 0.0001 * total <= count <= exact[word]


def test_approx_top_words_among_many_rare_ones(spark):
    # Made-up tweets: one frequent word, one at the limit, and tens of thousands that occur once.
    texts = [f"hot rare{i} once{i}" for i in range(30_000)] + ["edge"] * 91
    tweets = spark.createDataFrame([("US", t) for t in texts], "country_code string, tweet_text string").repartition(4)
    stop = spark.createDataFrame([("the",)], "word string")
    assert {tuple(r) for r in words.approx_top_words(tweets, stop).collect()} == {("hot", 30_000), ("edge", 91)}


def test_bernoulli_sample_size(spark):
    tables = data_dir(FOLDER)
    n = reports._tweets(spark, tables).count()
    k = reports.bernoulli_sample(spark, tables).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_hash_sample_is_the_same_under_any_partitioning(spark):
    tweets = reports._tweets(spark, data_dir(FOLDER))
    a = sorted(r.tweet_id for r in hash_sample(tweets.repartition(3)).collect())
    b = sorted(r.tweet_id for r in hash_sample(tweets.coalesce(1)).collect())
    assert a == b and len(a) > 0


def plan_text(df):
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(text):
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


@pytest.mark.parametrize(
    "build",
    [
        lambda t, s: places.tweets_per_country(t),
        lambda t, s: words.word_frequencies(t, s),
        lambda t, s: words.top_words_per_city(t, s),
    ],
)
def test_reports_run_without_python(spark, build):
    tables = data_dir(FOLDER)
    text = plan_text(build(reports._tweets(spark, tables), reports._stop(spark, tables)))
    assert "Python" not in text and "ArrowEval" not in text


def test_top_words_limit_rows_before_the_shuffle(spark):
    tables = data_dir(FOLDER)
    df = words.top_words_per_country(reports._tweets(spark, tables), reports._stop(spark, tables))
    assert "WindowGroupLimit" in plan_text(df)


def test_filters_reach_the_scan(spark):
    tables = data_dir(FOLDER)
    text = plan_text(places.tweets_per_city(reports._tweets(spark, tables)))
    assert "PushedFilters: [IsNotNull(country_code), IsNotNull(place_type), EqualTo(country_code,US), EqualTo(place_type,city)]" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda t: places.country_centroids(t),
    ],
)
def test_reports_scan_the_table_once(spark, build):
    assert scans(plan_text(build(reports._tweets(spark, data_dir(FOLDER))))) == 1


def test_columns_are_counted_one_at_a_time(spark):
    rows = spark.createDataFrame([("a", None), ("a", 1.0), ("", 2.0), (None, None)], "`a.b` string, c double")
    found = quality.column_distinct_counts(rows)
    assert "Expand" not in plan_text(found)
    assert sorted(map(tuple, found.collect())) == [("a.b", 2, 1), ("c", 2, 2)]
