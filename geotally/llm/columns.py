"""Adding columns that numpy computes from batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]


def with_computed(
    df: DataFrame, start: Callable[[], BatchFunction], fields: str, drop: Sequence[str] = (), batch_bytes: int | None = None
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string), computed batch by batch.

    ``start`` runs once in every task and returns the function that maps an
    Arrow batch to the new columns. All other columns pass through untouched;
    a new column replaces an input column of its name. ``batch_bytes`` cuts
    larger batches into parts of about that size, to save memory.
    """
    new = T.StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name not in new.names and f.name not in drop]
    names, types = [f.name for f in kept], {f.name: to_arrow_type(f.dataType) for f in new.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches if batch_bytes is None else smaller_batches(batches, batch_bytes):
            if batch.num_rows:
                found = compute(batch)
                arrays = [batch.column(n) for n in names] + [pa.array(found[n], kind) for n, kind in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, *types])

    return df.mapInArrow(run, T.StructType([*kept, *new.fields]))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores before it as no column of ``df`` is called, whatever the case."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def smaller_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches of more than about ``size`` bytes by rows; nothing is copied."""
    for batch in batches:
        rows = max(batch.num_rows * size // max(batch.nbytes, 1), 1)
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A string column as UTF-8 byte strings."""
    return batch.column(column).cast(pa.binary()).to_pylist()
