"""What people tweet: word counts, top words per group, token tables.

Tokens are the lower-cased pieces of a text split at every single space
(see :mod:`geotally.functions.text`). Word counts explode tokens and count
them with a partial/final hash aggregate; top words per group rank the
aggregated counts with a bounded per-group window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.text import word_set
from geotally.operators.cleaning import one_row_per_key, with_blank_strings
from geotally.operators.ranking import busiest_first, count_by, top_k, top_k_per_group
from geotally.operators.tokens import explode_tokens, explode_word_sets, min_length, report_tokens, without_stop_words
from geotally.plans.activity import utc_day
from geotally.plans.places import us_cities


def counted_words(
    rows: DataFrame, stop_words: DataFrame, min_chars: int, keys: tuple[str, ...] = (), text: str = "tweet_text"
) -> DataFrame:
    """Occurrences per ``(keys.., word)`` of tokens of at least ``min_chars``
    code points that are not stop words.

    Tokens are counted first (combined map-side) and the stop list meets
    the aggregated words, not every occurrence.
    """
    tokens_df = min_length(explode_tokens(rows, text, keep=list(keys)), min_chars)
    counts = without_stop_words(count_by(tokens_df, [*keys, "word"], "word_count"), stop_words)
    return counts.select(*keys, "word", "word_count")


def word_frequencies(tweets: DataFrame, stop_words: DataFrame, country_code: str = "US", min_chars: int = 2) -> DataFrame:
    """Word occurrences in one country's tweets (any place type), busiest first.

    Tokens shorter than ``min_chars`` code points and stop words are dropped.
    """
    # A missing code counts as '', so only the search for '' must look at both.
    code = F.col("country_code") if country_code else F.coalesce("country_code", F.lit(""))
    rows = with_blank_strings(tweets.where(code == country_code))
    return busiest_first(counted_words(rows, stop_words, min_chars), "word_count", "word")


def _top_words(counts: DataFrame, group: str, k: int) -> DataFrame:
    ranked = top_k_per_group(counts, [group], k, [F.col("word_count").desc(), F.col("word").asc()], "word_rank")
    return ranked.select(group, "word_rank", "word", "word_count")


def top_words_per_city(
    tweets: DataFrame, stop_words: DataFrame, cities: int = 5, words: int = 10, min_chars: int = 3
) -> DataFrame:
    """The ``words`` commonest words of each of the ``cities`` busiest US cities.

    Cities are ranked on US city rows, but words come from every row with a
    chosen place name, whatever its country or place type. The chosen cities
    are at most ``cities`` rows, so they are broadcast to the semi-join.
    """
    t = with_blank_strings(tweets)
    chosen = top_k(count_by(with_blank_strings(us_cities(tweets)), ["place_name"]), cities, "tweet_count", "place_name", "city_rank")
    rows = t.join(F.broadcast(chosen.select("place_name")), "place_name", "left_semi")
    return _top_words(counted_words(rows, stop_words, min_chars, ("place_name",)), "place_name", words)


def top_words_nested(
    tweets: DataFrame, stop_words: DataFrame, cities: int = 5, words: int = 10, min_chars: int = 3
) -> DataFrame:
    """:func:`top_words_per_city` with one row per city and its ranked word list."""
    ranked = top_words_per_city(tweets, stop_words, cities, words, min_chars)
    entries = F.sort_array(F.collect_list(F.struct("word_rank", "word", "word_count")))
    return ranked.groupBy("place_name").agg(
        F.transform(entries, lambda e: F.struct(e["word"].alias("word"), e["word_count"].alias("word_count"))).alias(
            "top_words"
        )
    )


def top_words_per_country(tweets: DataFrame, stop_words: DataFrame, words: int = 10, min_chars: int = 3) -> DataFrame:
    """The ``words`` commonest words of every country name."""
    counts = counted_words(with_blank_strings(tweets), stop_words, min_chars, ("country_name",))
    return _top_words(counts, "country_name", words)


def top_words_per_language(tweets: DataFrame, stop_words: DataFrame, words: int = 10, min_chars: int = 3) -> DataFrame:
    """The ``words`` commonest words of every language code."""
    counts = counted_words(with_blank_strings(tweets), stop_words, min_chars, ("language",))
    return _top_words(counts, "language", words)


def place_word_occurrences(tweets: DataFrame, stop_words: DataFrame, min_chars: int = 3) -> DataFrame:
    """Occurrences of every word in every place name (all places)."""
    return counted_words(with_blank_strings(tweets), stop_words, min_chars, ("place_name",))


def tweet_tokens(tweets: DataFrame) -> DataFrame:
    """``(tweet_id, position, word)`` for every token of every distinct tweet."""
    distinct = one_row_per_key(tweets.select("tweet_id", "tweet_text"))
    return explode_tokens(distinct, keep=["tweet_id"], with_position=True)


def filtered_tokens(tweets: DataFrame, stop_words: DataFrame, min_chars: int = 2) -> DataFrame:
    """Tokens of every distinct tweet without short tokens and stop words.

    ``position`` is the place in the unfiltered split.
    """
    all_tokens = tweet_tokens(tweets).where(F.length("word") >= min_chars)
    return without_stop_words(all_tokens, stop_words).select("tweet_id", "position", "word")


def distinct_tweet_tokens(tweets: DataFrame) -> DataFrame:
    """The sorted set of distinct tokens of every distinct tweet."""
    distinct = one_row_per_key(tweets.select("tweet_id", "tweet_text"))
    return distinct.select("tweet_id", F.sort_array(word_set("tweet_text")).alias("words"))


def word_document_frequency(tweets: DataFrame) -> DataFrame:
    """For every word, the number of distinct tweets whose text contains it."""
    distinct = one_row_per_key(tweets.select("tweet_id", "tweet_text"))
    return count_by(explode_word_sets(distinct), ["word"], "tweet_count")


def vocabulary_per_country(tweets: DataFrame) -> DataFrame:
    """Distinct tokens and total token occurrences of every country.

    One explode, then a count per (country, word) and a second aggregate per
    country; no join.
    """
    per_word = count_by(explode_tokens(with_blank_strings(tweets), keep=["country_name"]), ["country_name", "word"], "n")
    return per_word.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("n").alias("token_count")
    )


def stop_word_share(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Share of token occurrences that are stop words, per country.

    Tokens are counted per (country, word) first, so only the aggregated
    words meet the stop list.
    """
    per_word = count_by(explode_tokens(with_blank_strings(tweets), keep=["country_name"]), ["country_name", "word"], "n")
    flagged = per_word.join(stop_words.select("word").withColumn("is_stop", F.lit(True)), "word", "left")
    return (
        flagged.groupBy("country_name")
        .agg(
            F.sum("n").alias("token_count"),
            F.coalesce(F.sum(F.when(F.col("is_stop"), F.col("n"))), F.lit(0)).cast("long").alias("stop_count"),
        )
        .withColumn("stop_share", F.col("stop_count") / F.col("token_count"))
    )


def approx_top_words(
    tweets: DataFrame,
    stop_words: DataFrame,
    support: float = 0.001,
    error: float = 0.0001,
    country_code: str = "US",
    min_chars: int = 2,
) -> DataFrame:
    """Frequent words of :func:`word_frequencies`, without counting the rare ones.

    Spark's sketch of frequent items names the candidates in bounded memory;
    only those are then counted, exactly. Every word with at least ``support`` of
    the kept occurrences is returned, and none below ``support - error``.
    """
    # A missing code counts as '', so only the search for '' must look at both.
    code = F.col("country_code") if country_code else F.coalesce("country_code", F.lit(""))
    kept = report_tokens(with_blank_strings(tweets.where(code == country_code)), stop_words, min_chars)
    # The sketch's counts are off by less than 4 / tracked of all, a quarter of the support.
    tracked = math.ceil(16 / support)
    sketch = F.call_function("approx_top_k", F.col("word"), F.lit(math.ceil(2 / support)), F.lit(tracked))
    candidates = kept.agg(F.explode(sketch).alias("found")).select("found.item")
    counts = count_by(kept.join(candidates, F.col("word") == F.col("item"), "left_semi"), ["word"], "word_count")
    # All kept occurrences, as a scalar subquery.
    total = kept.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("word_count") >= total * F.lit(support - error / 2))


def distinctive_words_per_place(tweets: DataFrame, stop_words: DataFrame, k: int = 10, min_chars: int = 3) -> DataFrame:
    """The words that tell each place's tweets from all others, by log-likelihood ratio.

    A word is a candidate where a larger share of the place's tweets holds it
    than of all tweets. The score compares the four numbers of tweets from the
    place or not, with the word or not, with those expected if the two had nothing
    to do with each other.
    """
    rows = with_blank_strings(tweets).select("place_name", "tweet_text")
    words = min_length(explode_word_sets(rows, keep=["place_name"]), min_chars)
    both = without_stop_words(count_by(words, ["place_name", "word"], "tweets_with_word"), stop_words)
    places = count_by(rows, ["place_name"], "of_place")
    everywhere = both.groupBy("word").agg(F.sum("tweets_with_word").alias("of_word"))
    table = both.join(everywhere, "word").join(places, "place_name").withColumn("total", rows.agg(F.count(F.lit(1))).scalar())

    n, with_word, from_place, total = (F.col(c).cast("double") for c in ("tweets_with_word", "of_word", "of_place", "total"))
    cells = [
        (n, from_place, with_word),
        (from_place - n, from_place, total - with_word),
        (with_word - n, total - from_place, with_word),
        (total - from_place - with_word + n, total - from_place, total - with_word),
    ]
    parts = [F.when(seen > 0, seen * F.log(seen / (row * column / total))).otherwise(0.0) for seen, row, column in cells]
    wide = [F.col(c).cast("decimal(19,0)") for c in ("tweets_with_word", "total", "of_word", "of_place")]
    scored = table.where(wide[0] * wide[1] > wide[2] * wide[3]).withColumn("score", 2 * sum(parts[1:], parts[0]))
    ranked = top_k_per_group(scored, ["place_name"], k, [F.col("score").desc(), F.col("word").asc()], "word_rank")
    return ranked.select("place_name", "word_rank", "word", "tweets_with_word", "score")


def trending_words_per_country(
    tweets: DataFrame, stop_words: DataFrame, k: int = 10, min_chars: int = 3, days_before: int = 7
) -> DataFrame:
    """The words whose share of a country's tweets rose most, each day against the days before.

    Days without tweets count as days: the window follows the calendar. A country's
    day has one number of tweets, and so have the days before it, so shares are
    compared exactly by cross-multiplied counts.
    """
    once = with_blank_strings(one_row_per_key(tweets)).select("country_name", utc_day().alias("day"), "tweet_text")
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(number).rangeBetween(-days_before, -1)

    days = count_by(once, ["country_name", "day"], "tweets")
    days = days.withColumn("base_tweets", F.sum("tweets").over(before("country_name"))).where("base_tweets IS NOT NULL")
    words = min_length(explode_word_sets(once, keep=["country_name", "day"]), min_chars)
    words = without_stop_words(count_by(words, ["country_name", "day", "word"], "n"), stop_words)
    words = words.withColumn("base_n", F.coalesce(F.sum("n").over(before("country_name", "word")), F.lit(0)))
    n, base_n, tweets_, base_tweets = (F.col(c).cast("decimal(19,0)") for c in ("n", "base_n", "tweets", "base_tweets"))
    rising = words.join(days, ["country_name", "day"]).withColumn("rise", n * base_tweets - base_n * tweets_).where("rise > 0")
    ranked = top_k_per_group(rising, ["country_name", "day"], k, [F.col("rise").desc(), F.col("word").asc()], "word_rank")
    shares = (F.col("n") / F.col("tweets")).alias("share"), (F.col("base_n") / F.col("base_tweets")).alias("base_share")
    return ranked.select("country_name", "day", "word_rank", "word", *shares)
