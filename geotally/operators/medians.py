"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """``(keys.., median)`` of a whole-numbered column; for an even count the mean of the two middle values.

    Equal values are counted first. Counts per range of ``width`` values tell in
    which ranges the middle values lie, and only those ranges are put in
    order, so a huge group doesn't end in one task. ``keys`` must not be null.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.floor(F.col(value) / width))
    parts = counts.groupBy(*keys, "part").agg(F.sum("n").alias("in_part"))
    parts = parts.withColumn("before", F.sum("in_part").over(Window.partitionBy(*keys).orderBy("part")) - F.col("in_part"))
    total = F.sum("in_part").over(Window.partitionBy(*keys))
    parts = parts.withColumn("low", F.floor((total + 1) / 2)).withColumn("high", F.floor(total / 2) + 1)
    middle = parts.where("high > before AND low <= before + in_part")

    within = Window.partitionBy(*keys, "part").orderBy(value)
    ranked = counts.join(middle, [*keys, "part"]).withColumn("reached", F.col("before") + F.sum("n").over(within))
    at = [F.min(F.when(F.col("reached") >= F.col(rank), F.col(value))) for rank in ("low", "high")]
    return ranked.groupBy(*keys).agg(((at[0] + at[1]) / 2).alias("median"))
