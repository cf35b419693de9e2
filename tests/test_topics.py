"""Sorting tweets into topics. The small texts are made up for the tests."""

from collections import Counter

from geotally.plans.topics import tweet_topics
from geotally.sources.tables import read_geo_tweets, read_stop_words, stop_word_list
from tests import fixtures
from tests.conftest import data_dir


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "tweet_id long, tweet_text string")


def test_topics_of_small_texts(spark, tmp_path):
    texts = ["rain cloud", "rain wind", "Rain cloud", "goal match", "goal team", "cloud", "match team", "team match match", "the", "ab", None, ""]
    found = tweet_topics(table(spark, texts), fixtures.stop_words(spark), str(tmp_path / "words"), topics=2)
    topic = {r.tweet_id: r.topic for r in found.collect()}
    assert set(topic) == set(range(8)) and set(topic.values()) <= {1, 2}
    assert topic[0] == topic[1] == topic[2] and topic[6] == topic[7]
    typical = spark.read.parquet(str(tmp_path / "words"))
    assert typical.where("topic = 1 AND word_rank = 1").first().word in ("rain", "cloud")


def test_no_tweets_no_topics(spark, tmp_path):
    assert tweet_topics(table(spark, []), fixtures.stop_words(spark), str(tmp_path / "words")).collect() == []


def common_words(texts):
    """Mean number of words that two different texts have in common."""
    counts = Counter(w for words in texts for w in words)
    return sum(n * (n - 1) for n in counts.values()), len(texts) * (len(texts) - 1)


def test_tweets_of_a_topic_share_words(spark, tmp_path):
    tweets, stop = read_geo_tweets(spark, data_dir("sf0.01")), stop_word_list(read_stop_words(spark, data_dir("sf0.01")))
    topic = {r.tweet_id: r.topic for r in tweet_topics(tweets, stop, str(tmp_path / "words")).collect()}
    ignored = {r.word for r in stop.collect()}
    words = {
        r.tweet_id: frozenset(w for w in (r.tweet_text or "").lower().split(" ") if len(w) > 2 and w not in ignored)
        for r in tweets.select("tweet_id", "tweet_text").collect()
    }
    assert set(topic) == {i for i, own in words.items() if own}
    assert len({(words[i], t) for i, t in topic.items()}) == len({words[i] for i in topic})
    shared, pairs = common_words([words[i] for i in topic])
    within = [common_words([words[i] for i in topic if topic[i] == t]) for t in set(topic.values())]
    assert sum(s for s, _ in within) / sum(p for _, p in within) >= 2.5 * shared / pairs
