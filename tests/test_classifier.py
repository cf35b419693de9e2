"""The place classifier on eight hand-made tweets, plus consistency checks."""

import math

import pytest
from pyspark.sql import functions as F
from geotally.plans import classifier
from tests import fixtures

CASES = [
    # query, winners in skip mode, winners in strict mode
    ("fish", {("A", 0.25)}, {("A", 0.25)}),
    ("FISH fish", {("A", 0.25)}, {("A", 0.25)}),
    ("red", {("A", 0.25), ("B", 0.25)}, {("A", 0.25), ("B", 0.25)}),
    ("red fish", {("B", 0.25)}, {("A", 0.125)}),
    ("fish zzz", {("A", 0.25)}, set()),
    ("zzz", set(), set()),
    ("zzz ", {("C", 0.125)}, set()),
]


@pytest.fixture(scope="module")
def training(spark):
    return fixtures.classifier_tweets(spark)


def winners(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.query_id, set()).add((r.place_name, round(r.score, 9)))
    return out


def test_priors(training):
    rows = {r.place_name: (r.tweet_count, r.prior) for r in classifier.place_priors(training).collect()}
    assert rows == {"A": (4, 0.5), "B": (2, 0.25), "C": (2, 0.25)}


def test_word_counts_count_tweets_not_occurrences(training):
    rows = {(r.place_name, r.word): r.tweets_with_word for r in classifier.place_word_counts(training).collect()}
    assert rows[("A", "red")] == 2
    assert rows[("C", "")] == 1


@pytest.mark.parametrize("mode,column", [("skip", 1), ("strict", 2)])
def test_winners_scored_one_query_at_a_time(spark, training, mode, column):
    for case in CASES:
        got = winners(classifier.classify_place(training, fixtures.queries(spark, [case[0]]), mode))
        assert got.get(0, set()) == case[column], case[0]


@pytest.mark.parametrize("mode,column", [("skip", 1), ("strict", 2)])
def test_scoring_all_queries_together_equals_alone(spark, training, mode, column):
    got = winners(classifier.classify_place(training, fixtures.queries(spark, [c[0] for c in CASES]), mode))
    for i, case in enumerate(CASES):
        assert got.get(i, set()) == case[column], case[0]


def test_long_queries_do_not_underflow(spark, training):
    text = " ".join(["red"] + [f"w{i}" for i in range(400)])
    row = classifier.classify_place(training, fixtures.queries(spark, [text])).first()
    assert row is not None and math.isfinite(row.log_score)


def test_rankings_order_near_ties_by_name(spark, training):
    rows = classifier.place_rankings_per_query(training, fixtures.queries(spark, ["red"])).orderBy("place_rank").collect()
    assert [(r.place_rank, r.place_name) for r in rows] == [(1, "A"), (2, "B")]


def test_updated_model_equals_a_fresh_fit(spark, training):
    first = training.where(F.col("tweet_id") < 5)
    rest = training.where(F.col("tweet_id") >= 5)
    updated = classifier.update_model(classifier.fit_place_model(first), rest)
    fresh = classifier.fit_place_model(training)
    assert sorted(map(tuple, classifier.model_table(updated).collect())) == sorted(
        map(tuple, classifier.model_table(fresh).collect())
    )


def laid_out(table):
    return sorted((r.label, r.tweet_count, round(r.log_prior, 9), sorted(zip(r.words, r.counts))) for r in table.collect())


def test_kfold_equals_one_fit_per_fold(spark):
    tweets = fixtures.tweets(spark).unionByName(fixtures.classifier_tweets(spark).withColumn("tweet_id", F.col("tweet_id") + 7))
    got = {r.fold: (r.test_count, r.correct_count) for r in classifier.classifier_kfold_accuracy(tweets, folds=3).collect()}
    expected = {}
    for f in range(3):
        in_fold = F.pmod("tweet_id", F.lit(3)) == f
        train = tweets.where(~in_fold)
        tests = tweets.where(in_fold).dropDuplicates(["tweet_id"])
        qs = tests.select(F.col("tweet_id").alias("query_id"), F.col("tweet_text").alias("text"), "place_name")
        wins = classifier.classify_place(train, qs.select("query_id", "text")).collect()
        truth = {r.query_id: r.place_name for r in qs.collect()}
        correct = {w.query_id for w in wins if truth[w.query_id] == w.place_name}
        expected[f] = (len(truth), len(correct))
    assert got == expected
