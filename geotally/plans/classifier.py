"""The place classifier: fitting, scoring, winners, evaluation.

A Naive Bayes model over word sets (see :mod:`geotally.operators.naive_bayes`)
predicts where a message was written from its words. Every job fits once and
scores any number of texts in the same plan; one text is just a one-row
query table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.operators import naive_bayes as nb
from geotally.operators import smoothed_bayes
from geotally.operators.cleaning import one_row_per_key
from geotally.sinks.tables import stored

PLACE = "place_name"
COUNTRY = "country_name"
HOLDOUT_MODULUS = 100
FOLDS = 5


def fit_place_model(tweets: DataFrame, vocabulary: DataFrame | None = None, label: str = PLACE) -> nb.NaiveBayesModel:
    """Fit on every tweet row (repeats included); the class is ``label``."""
    return nb.fit(tweets, label=label, text="tweet_text", vocabulary=vocabulary)


def place_priors(tweets: DataFrame) -> DataFrame:
    """``(place_name, tweet_count, prior)`` of every place."""
    return nb.fit_priors(tweets, PLACE)


def place_word_counts(tweets: DataFrame) -> DataFrame:
    """``(place_name, word, tweets_with_word)``: tweets of a place holding a word."""
    return fit_place_model(tweets).word_counts


def place_scores(
    tweets: DataFrame, queries: DataFrame, mode: str = "skip", label: str = PLACE, best: int | None = None
) -> DataFrame:
    """Score of every class that matches a word of each query text, or of those that can be among the ``best``."""
    return nb.score(nb.fit_scoring_table(tweets, label, "tweet_text"), queries, "text", mode, best)


def classify_place(tweets: DataFrame, queries: DataFrame, mode: str = "skip") -> DataFrame:
    """Winning place(s) of every query; ties within 1e-9 are all kept."""
    return nb.winners(place_scores(tweets, queries, mode, best=1))


def classify_country(tweets: DataFrame, queries: DataFrame) -> DataFrame:
    """Winning country name(s) of every query, the same classifier by country."""
    return nb.winners(place_scores(tweets, queries, label=COUNTRY, best=1)).select("query_id", COUNTRY, "log_score")


def place_rankings_per_query(tweets: DataFrame, queries: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best places per query, ranked; near-equal scores ordered by name."""
    return nb.ranked(place_scores(tweets, queries, best=k), PLACE, k)


def holdout_split(tweets: DataFrame, modulus: int = HOLDOUT_MODULUS) -> tuple[DataFrame, DataFrame]:
    """``(training rows, held-out queries)``: ids divisible by ``modulus`` are held out.

    Held-out tweets are taken once per id and become queries
    ``(query_id, text, true_place)``; training keeps every other row. The queries
    are stored, as classifying reads them several times.
    """
    held = F.pmod(F.col("tweet_id"), F.lit(modulus)) == 0
    training = tweets.where(~held)
    queries = one_row_per_key(tweets.where(held).select("tweet_id", "tweet_text", "place_name")).select(
        F.col("tweet_id").alias("query_id"),
        F.col("tweet_text").alias("text"),
        F.coalesce(F.col("place_name"), F.lit("")).alias("true_place"),
    )
    return training, stored(queries, "held-out-queries")


def classify_batch(tweets: DataFrame) -> DataFrame:
    """Train on most tweets and classify the texts of the held-out ones."""
    training, queries = holdout_split(tweets)
    return classify_place(training, queries)


def _accuracy(queries: DataFrame, wins: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: test queries, those with a winner, those won by their own place."""
    truth = queries.select(*by, "query_id", "true_place")
    hits = (
        wins.join(truth, [*by, "query_id"])
        .groupBy(*by, "query_id")
        .agg(F.max((F.col(PLACE) == F.col("true_place")).cast("int")).alias("hit"))
    )
    return (
        truth.join(hits, [*by, "query_id"], "left")
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("test_count"),
            F.count("hit").alias("predicted_count"),
            F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("correct_count"),
        )
    )


def classifier_holdout_accuracy(tweets: DataFrame) -> DataFrame:
    """Test, predicted and correct counts and accuracy on the held-out tweets."""
    training, queries = holdout_split(tweets)
    wins = classify_place(training, queries.select("query_id", "text"))
    counts = _accuracy(queries, wins, [])
    return counts.withColumn(
        "accuracy", F.when(F.col("test_count") > 0, F.col("correct_count") / F.col("test_count"))
    )


def classifier_kfold_accuracy(tweets: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Cross-validated accuracy with ``fold = tweet_id mod folds``.

    Instead of fitting one model per fold, words are counted once for all of
    them (see :func:`~geotally.operators.naive_bayes.fold_scoring_table`).
    """
    rows = tweets.withColumn("fold", F.pmod(F.col("tweet_id"), F.lit(folds)).cast("long"))
    model = nb.fold_scoring_table(rows, folds, PLACE)
    queries = one_row_per_key(rows.select("tweet_id", "fold", "tweet_text", "place_name")).select(
        "fold",
        F.col("tweet_id").alias("query_id"),
        F.col("tweet_text").alias("text"),
        F.coalesce(F.col("place_name"), F.lit("")).alias("true_place"),
    )
    queries = stored(queries, "fold-queries")
    wins = nb.classify(model, queries.select("fold", "query_id", "text"))
    counts = _accuracy(queries, wins, ["fold"])
    return counts.select(
        "fold", "test_count", "correct_count", (F.col("correct_count") / F.col("test_count")).alias("accuracy")
    )


def update_model(model: nb.NaiveBayesModel, new_rows: DataFrame) -> nb.NaiveBayesModel:
    """Add the counts of new training rows to a fitted model (no refit)."""
    return nb.merge(model, fit_place_model(new_rows, label=model.label))


def model_table(model: nb.NaiveBayesModel) -> DataFrame:
    """Word counts with each class's tweet count: the model as one table."""
    sizes = model.priors.select(model.label, F.col("tweet_count").alias("place_tweet_count"))
    return model.word_counts.join(sizes, model.label)


def country_from_text(tweets: DataFrame, held_out: Column) -> DataFrame:
    """``(tweet_id, predicted_country)`` of the held-out tweets, by a smoothed model of the other tweets' words."""
    rows = one_row_per_key(tweets).select("tweet_id", "country_name", "tweet_text")
    model = smoothed_bayes.fit(rows.where(~held_out), "country_name", "tweet_text")
    return smoothed_bayes.predict(model, rows.where(held_out), "tweet_text", "predicted_country").select("tweet_id", "predicted_country")
