"""Hash keys for repeatable sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_sample_key(key: Column | str, seed: int = 5, width: int = 8) -> Column:
    """First ``width`` lower-case hex characters of md5('<seed>:<key>').

    The value depends only on the key, so a sample that keeps keys below a
    threshold is the same under any partitioning and keeps all copies of a key.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, width)
