"""Counting, ordering and per-group ranking.

All counts are partial-then-final hash aggregates, so a hot key is combined
map-side before the shuffle. Per-group top-k uses ``row_number`` with a
``<= k`` filter, which Spark plans as a partial ``WindowGroupLimit`` before
the shuffle and a final one after it: a group sends at most k rows per map
partition, however large it is. Arg-max per group is an aggregate of
``max(struct(...))`` and has no window at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "tweet_count") -> DataFrame:
    """Rows per distinct key, as a ``bigint`` column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def busiest_first(df: DataFrame, count: str, *names: str) -> DataFrame:
    """Order by ``count`` descending, then ``names`` ascending (code-point order)."""
    return df.orderBy(F.col(count).desc(), *[F.col(n).asc() for n in names])


def top_k(df: DataFrame, k: int, count: str, name: str, rank: str) -> DataFrame:
    """The first ``k`` rows by ``count`` descending then ``name``, ranked 1..k."""
    order = Window.orderBy(F.col(count).desc(), F.col(name).asc())
    top = df.orderBy(F.col(count).desc(), F.col(name).asc()).limit(k)
    return top.select(F.row_number().over(order).cast("long").alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank: str,
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with a 1-based ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank, F.row_number().over(w))
        .where(F.col(rank) <= k)
        .withColumn(rank, F.col(rank).cast("long"))
    )


def argmax_per_group(df: DataFrame, group: Sequence[str], count: str, earliest: str) -> DataFrame:
    """One row per group: the ``earliest`` value with the largest ``count``.

    Ties go to the smallest ``earliest`` value. Computed as an aggregate of
    ``max(struct(count, -earliest))``, which combines map-side.
    """
    best = F.max(F.struct(F.col(count).alias("c"), (-F.col(earliest)).alias("neg")))
    return df.groupBy(*group).agg(best.alias("best")).select(
        *group,
        (-F.col("best.neg")).cast(df.schema[earliest].dataType).alias(earliest),
        F.col("best.c").alias(count),
    )


def all_maxima_per_group(df: DataFrame, group: Sequence[str], count: str) -> DataFrame:
    """Every row whose ``count`` equals its group's maximum (ties kept)."""
    w = Window.partitionBy(*group)
    return df.withColumn("_max", F.max(count).over(w)).where(F.col(count) == F.col("_max")).drop("_max")
