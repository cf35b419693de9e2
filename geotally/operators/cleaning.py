"""Null handling and removal of repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.schema import STRING_FIELDS


def with_blank_strings(df: DataFrame, columns: Sequence[str] = STRING_FIELDS) -> DataFrame:
    """Replace null with ``''`` in the listed string columns that ``df`` has.

    The reports treat a missing string as the empty string, which is a real
    value of its own (for example the country of places outside any country).
    """
    present = set(columns) & {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in present else F.col(c) for c in df.columns])


def one_row_per_key(df: DataFrame, key: Sequence[str] = ("tweet_id",)) -> DataFrame:
    """One row per key, for tables whose rows with an equal key are copies.

    Planned as a hash aggregate on the key with partial aggregation, so the
    copies of even a very hot key collapse map-side before the shuffle.
    """
    return df.dropDuplicates(list(key))
