"""Sampling: a repeatable hash sample and a seeded Bernoulli sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geotally.functions.hashing import md5_sample_key

# Keeps md5 keys below this 8-hex-digit threshold: about one tenth of keys.
TENTH_THRESHOLD = "1999999a"


def hash_sample(df: DataFrame, key: str = "tweet_id", seed: int = 5, threshold: str = TENTH_THRESHOLD) -> DataFrame:
    """Rows whose key hashes below ``threshold``; all copies of a key go together.

    The choice depends only on the key, so the sample is the same under any
    partitioning or cluster size, and it is a plain filter (no shuffle).
    """
    return df.where(md5_sample_key(key, seed, len(threshold)) < threshold)


def bernoulli_sample(df: DataFrame, fraction: float = 0.1, seed: int = 5) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
