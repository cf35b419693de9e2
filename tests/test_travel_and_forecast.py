"""Trips between cities, and the forecast of hourly activity. All rows are made up for the tests."""

import statistics

import pandas as pd
import pytest

from geotally.operators.medians import exact_median
from geotally.plans.forecast import activity_forecast
from geotally.plans.travel import city_flows
from geotally.sources.tables import read_geo_tweets
from tests.conftest import data_dir

HOUR = 3_600_000


def table(spark, rows):
    return spark.createDataFrame(
        rows, "tweet_id long, username string, utc_time long, place_type string, country_code string, place_name string"
    )


def test_trips_cross_days_and_skip_other_places(spark):
    rows = [
        (1, "ann", 0, "city", "US", "A"),
        (2, "ann", HOUR, "poi", "US", "B"),  # not a city: doesn't interrupt the trip
        (3, "ann", 50 * HOUR, "city", "US", "C"),
        (3, "ann", 50 * HOUR, "city", "US", "C"),  # a copy
        (5, "ann", 51 * HOUR, "city", "US", "A"),
        (4, "ann", 51 * HOUR, "city", "IE", "C"),  # equal times go by id: C, then IE C, then A
        (6, "bob", 0, "city", "US", "A"),
        (7, "bob", 2 * HOUR, "city", "US", "C"),
        (8, "bob", 3 * HOUR, "city", "US", "C"),
    ]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in city_flows(table(spark, rows)).collect()}
    assert found == {
        ("US", "A", "US", "C"): (2, 2, 26.0),
        ("US", "C", "IE", "C"): (1, 1, 1.0),
        ("IE", "C", "US", "A"): (1, 1, 0.0),
    }


def test_no_tweets_no_trips(spark):
    assert city_flows(table(spark, [])).collect() == []


def test_medians_equal_sorting(spark):
    values = {"a": [5], "b": [1, 9], "c": [3, 3, 3, 40], "d": [(i * 7919) % 101 for i in range(500)], "e": [0, 0, 99, 99, 99]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    assert {r.k: r.median for r in exact_median(df, ["k"], "v", 10).collect()} == {k: statistics.median(v) for k, v in values.items()}


def activity(spark, rows):
    return spark.createDataFrame(rows, "tweet_id long, utc_time long, country_name string")


def test_forecast_repeats_a_steady_rhythm(spark):
    # Two tweets at 5 o'clock every day for 40 days; a country that first tweets in the forecast week isn't learnt.
    rows = [(2 * d + i, (24 * d + 5) * HOUR, None) for d in range(40) for i in range(2)] + [(999, 38 * 24 * HOUR, "new")]
    found = activity_forecast(activity(spark, rows)).toPandas()
    assert len(found) == 168 and set(found["country_name"]) == {""}
    assert found["hour_start"].min() == pd.Timestamp("1970-02-02") and found["hour_start"].max() == pd.Timestamp("1970-02-08 23:00")
    assert (found["expected_count"] == (found["hour_start"].dt.hour == 5) * 2.0).all()


def test_forecast_without_anything_to_learn(spark):
    assert activity_forecast(activity(spark, [])).collect() == []
    assert activity_forecast(activity(spark, [(1, 5 * HOUR, "x")])).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, folder):
    tweets = read_geo_tweets(spark, data_dir(folder))
    found = activity_forecast(tweets).toPandas()
    rows = tweets.select("tweet_id", "utc_time", "country_name").distinct().toPandas()
    counts = rows.groupby([rows["country_name"].fillna(""), rows["utc_time"] // HOUR]).size()
    hours = found["hour_start"].astype("datetime64[s]").astype("int64") // 3600

    def true(shift):
        return pd.Series([counts.get((c, h - shift), 0) for c, h in zip(found["country_name"], hours)])

    error, repeated = ((found["expected_count"] - true(0)) ** 2).sum(), ((true(168) - true(0)) ** 2).sum()
    assert error <= 0.6 * repeated
