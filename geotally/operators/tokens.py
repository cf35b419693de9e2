"""Token streams: one row per token, filters and stop-word removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.text import tokens, word_set


def explode_tokens(
    df: DataFrame,
    text: str = "tweet_text",
    keep: Sequence[str] = (),
    with_position: bool = False,
) -> DataFrame:
    """One row per token occurrence of ``text``, carrying the ``keep`` columns.

    With ``with_position`` the 0-based position in the split is kept as a
    ``bigint`` column ``position``.
    """
    if with_position:
        return df.select(*keep, F.posexplode(tokens(text)).alias("position", "word")).withColumn(
            "position", F.col("position").cast("long")
        )
    return df.select(*keep, F.explode(tokens(text)).alias("word"))


def explode_word_sets(df: DataFrame, text: str = "tweet_text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct token of each row's text."""
    return df.select(*keep, F.explode(word_set(text)).alias("word"))


def min_length(tokens_df: DataFrame, length: int) -> DataFrame:
    """Keep tokens of at least ``length`` code points."""
    return tokens_df.where(F.length("word") >= length)


def without_stop_words(tokens_df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop word (an anti-join on ``word``).

    The stop list is not hinted for broadcast: Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return tokens_df.join(stop_words.select("word"), "word", "left_anti")


def report_tokens(
    df: DataFrame,
    stop_words: DataFrame,
    min_chars: int,
    text: str = "tweet_text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokens of at least ``min_chars`` code points that are not stop words."""
    return without_stop_words(min_length(explode_tokens(df, text, keep), min_chars), stop_words)
