"""A Naive Bayes classifier of texts with smoothed word probabilities, for few classes.

A class's probability of a word mixes the share of the class's texts that hold
it with the share of all texts, which counts as ``smoothing`` texts more. So a
class is not favoured for knowing few of a text's words. A word that a class
never used adds the same to its score for every such word, which leaves two
parts: one for each (word, class) that occurs, and one that depends only on the
class and on how many known words a text has. Classes without any of the words
are thus compared by the second part alone, without listing their words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.text import blank_if_null, word_set
from geotally.operators.ranking import count_by
from geotally.sinks.tables import stored


@dataclass(frozen=True)
class SmoothedBayes:
    """``classes`` has ``label`` and ``texts``; ``gains`` has ``word``, ``label`` and the gain of a text that holds the word."""

    classes: DataFrame
    gains: DataFrame
    smoothing: float


def fit(labelled: DataFrame, label: str, text: str, smoothing: float = 1.0) -> SmoothedBayes:
    """Count the texts of each class and the words in them; null strings count as ''."""
    rows = labelled.select(blank_if_null(label).alias("label"), word_set(text).alias("words"))
    classes = stored(count_by(rows, ["label"], "texts"), "classes")
    counts = count_by(rows.select("label", F.explode("words").alias("word")), ["label", "word"], "n")
    # One row per class at most for each word, so the sum over classes is small.
    share = F.sum("n").over(Window.partitionBy("word")) / classes.agg(F.sum("texts")).scalar()
    gains = counts.select("word", "label", F.log1p(F.col("n") / (smoothing * share)).alias("gain"))
    return SmoothedBayes(classes, stored(gains, "word_gains"), smoothing)


def predict(model: SmoothedBayes, rows: DataFrame, text: str, prediction: str) -> DataFrame:
    """``rows`` with the likeliest label of each ``text``; of equally likely ones, the first by name.

    Every distinct text is scored once. Null counts as ''. Words that the model
    doesn't know are skipped; a text without known words gets the commonest label.
    """
    texts = rows.groupBy(blank_if_null(text).alias("_text")).agg(F.count(F.lit(1)))
    texts = stored(texts.select("_text", F.monotonically_increasing_id().alias("id")), "texts")
    words = texts.select("id", F.explode(word_set("_text")).alias("word"))
    known = words.join(model.gains.select("word").distinct(), "word", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("known"))
    sizes = texts.select("id").join(known, "id", "left").select("id", F.coalesce("known", F.lit(0)).alias("known"))

    base = F.log("texts") - F.col("known") * F.log(F.col("texts") + model.smoothing)
    gained = words.join(model.gains, "word").groupBy("id", "label").agg(F.sum("gain").alias("gain"))
    scored = gained.join(sizes, "id").join(model.classes, "label").select("id", "label", (base + F.col("gain")).alias("score"))
    # The best label without any gain depends on the number of known words alone: few numbers, few classes.
    lengths = sizes.groupBy("known").agg(F.lit(1).alias("one"))
    plain = lengths.join(model.classes.withColumn("one", F.lit(1)), "one").groupBy("known")
    plain = plain.agg(F.min(F.struct((-base).alias("loss"), "label")).alias("best"))
    plain = sizes.join(plain, "known").select("id", "best.label", (-F.col("best.loss")).alias("score"))
    best = F.min(F.struct((-F.col("score")).alias("loss"), "label")).alias("best")
    chosen = scored.union(plain).groupBy("id").agg(best).select("id", F.col("best.label").alias(prediction))
    named = texts.join(chosen, "id").drop("id")
    return rows.withColumn("_text", blank_if_null(text)).join(named, "_text").select(*rows.columns, prediction)
