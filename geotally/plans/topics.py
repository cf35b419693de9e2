"""What people tweet about: topics around common words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.operators import smoothed_bayes
from geotally.operators.cleaning import one_row_per_key
from geotally.operators.ranking import count_by, top_k, top_k_per_group
from geotally.operators.tokens import explode_word_sets, min_length, without_stop_words
from geotally.sinks.tables import stored


def tweet_topics(tweets: DataFrame, stop_words: DataFrame, path: str, topics: int = 20, min_chars: int = 3) -> DataFrame:
    """``(tweet_id, topic)`` with topics 1 to ``topics``, by the tweet's distinct words alone.

    The commonest words each start a topic, which gets the tweets that hold its
    word; a tweet with several goes to the commonest. From these a smoothed
    Naive Bayes model learns the other words of every topic and places the
    tweets that hold none of the first words. Words of fewer than ``min_chars``
    characters and stop words are ignored, and tweets without other words left
    out. Each topic's most typical words are written to ``path``.
    """
    rows = explode_word_sets(one_row_per_key(tweets.select("tweet_id", "tweet_text")), keep=["tweet_id"])
    words = stored(without_stop_words(min_length(rows, min_chars), stop_words).select("tweet_id", "word"), "topic-words")
    first = top_k(count_by(words, ["word"], "n"), topics, "n", "word", "topic").select("word", "topic")
    # At most one row for each topic, so this side is always small.
    marked = words.join(F.broadcast(first), "word", "left").groupBy("tweet_id")
    marked = stored(marked.agg(F.min("topic").alias("topic"), F.array_join(F.sort_array(F.collect_set("word")), " ").alias("text")), "topic-texts")

    model = smoothed_bayes.fit(marked.where("topic IS NOT NULL").withColumn("topic", F.col("topic").cast("string")), "topic", "text")
    rest = smoothed_bayes.predict(model, marked.where("topic IS NULL").select("tweet_id", "text"), "text", "topic")
    placed = marked.where("topic IS NOT NULL").select("tweet_id", F.col("topic").cast("int"))
    placed = stored(placed.union(rest.select("tweet_id", F.col("topic").cast("int"))), "topics")
    typical_words(words.join(placed, "tweet_id")).write.parquet(path)
    return placed


def typical_words(words: DataFrame, k: int = 20) -> DataFrame:
    """``(topic, word_rank, word, tweet_count)``: the words that a topic has most above its share of all tweets' words."""
    counts = count_by(words, ["topic", "word"])
    of_word = F.sum("tweet_count").over(Window.partitionBy("word"))
    shares = counts.withColumn("share", F.col("tweet_count") / of_word)
    topics = count_by(words, ["topic"], "words")
    shares = shares.join(topics.withColumn("expected", F.col("words") / F.sum("words").over(Window.partitionBy())), "topic")
    gain = F.col("tweet_count") * F.log(F.col("share") / F.col("expected"))
    best = top_k_per_group(shares.withColumn("gain", gain), ["topic"], k, [F.col("gain").desc(), F.col("word").asc()], "word_rank")
    return best.select("topic", "word_rank", "word", "tweet_count")
