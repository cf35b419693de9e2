"""Reports on a 35-tweet table whose answers are worked out by hand."""

import pytest

from geotally.plans import places, words
from tests import fixtures


@pytest.fixture(scope="module")
def tweets(spark):
    return fixtures.tweets(spark)


@pytest.fixture(scope="module")
def stop(spark):
    return fixtures.stop_words(spark)


def test_tweets_per_country_in_report_order(tweets):
    rows = [tuple(r) for r in places.tweets_per_country(tweets).collect()]
    assert rows == [("United States", 12), ("India", 11), ("Ireland", 10), ("", 1), ("Chile", 1)]


def test_centroids_keep_countries_above_ten(tweets):
    rows = {r.country_name: (r.latitude, r.longitude) for r in places.country_centroids(tweets).collect()}
    assert set(rows) == {"United States", "India"}
    assert rows["United States"][0] == pytest.approx(33.625)
    assert rows["United States"][1] == pytest.approx(-86.833333, abs=1e-6)


def test_tweets_per_city_excludes_other_place_types(tweets):
    assert [tuple(r) for r in places.tweets_per_city(tweets).collect()] == [("Austin, TX", 6), ("Boston, MA", 5)]


def test_word_frequencies_keep_repeats_and_two_letter_words(tweets, stop):
    rows = [tuple(r) for r in words.word_frequencies(tweets, stop).collect()]
    assert rows == [("big", 12), ("go", 10), ("tacos", 6), ("sox,", 5), ('"hola', 1)]


def test_top_words_per_city_count_every_row_of_the_city(tweets, stop):
    rows = [tuple(r) for r in words.top_words_per_city(tweets, stop).orderBy("place_name", "word_rank").collect()]
    assert rows == [
        ("Austin, TX", 1, "big", 12),
        ("Austin, TX", 2, "tacos", 6),
        ("Austin, TX", 3, '"hola', 1),
        ("Boston, MA", 1, "sox,", 5),
    ]


def test_top_words_limits(tweets, stop):
    rows = [tuple(r) for r in words.top_words_per_city(tweets, stop, cities=1, words=2).collect()]
    assert sorted(rows) == [("Austin, TX", 1, "big", 12), ("Austin, TX", 2, "tacos", 6)]


def test_top_words_nested_keeps_rank_order(tweets, stop):
    rows = {r.place_name: [(w.word, w.word_count) for w in r.top_words] for r in words.top_words_nested(tweets, stop).collect()}
    assert rows == {"Austin, TX": [("big", 12), ("tacos", 6), ('"hola', 1)], "Boston, MA": [("sox,", 5)]}


def test_top_cities_are_the_head_of_the_city_ranking(tweets):
    top = [(r.place_name, r.tweet_count) for r in places.top_cities(tweets).orderBy("city_rank").collect()]
    assert top == [tuple(r) for r in places.tweets_per_city(tweets).collect()][:5]


def test_answers_do_not_depend_on_partitioning(tweets, stop):
    one = sorted(tuple(r) for r in words.word_frequencies(tweets.coalesce(1), stop).collect())
    many = sorted(tuple(r) for r in words.word_frequencies(tweets.repartition(7), stop).collect())
    assert one == many
