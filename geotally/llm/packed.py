"""Shuffling long arrays of numbers as a few packed rows.

Anchors and windows of a corpus are hundreds of small numbers a document. A
task sends those of a whole batch as one binary row for each receiving part,
which costs far less than a row for each number.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from geotally.llm.storage import partitions

PARTS_PER_TASK = 4
PACKED = "part int, data binary"


def number_of_parts(df: DataFrame) -> int:
    """How many parts to deal to: a few for each shuffle partition, so a task holds one at a time."""
    return PARTS_PER_TASK * partitions(df.sparkSession)


def deal(part: np.ndarray, columns: Mapping[str, np.ndarray]) -> pd.DataFrame:
    """One row for each part, with the values of all columns that go there."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    limits = np.concatenate([np.flatnonzero(np.diff(part, prepend=-1)), [len(part)]])
    ordered = [c[order] for c in columns.values()]
    data = [b"".join(c[a:b].tobytes() for c in ordered) for a, b in zip(limits[:-1], limits[1:])]
    return pd.DataFrame({"part": part[limits[:-1]].astype(np.int32), "data": data})


def dealt(df: DataFrame) -> DataFrame:
    """Bring the rows of each part together."""
    return df.repartition(partitions(df.sparkSession), "part").sortWithinPartitions("part")


def parts(batches: Iterator[pd.DataFrame], types: Mapping[str, str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of one part after another, from rows that :func:`dealt` arranged."""
    current, rows = None, []
    for batch in batches:
        for part, data in zip(batch["part"], batch["data"]):
            if part != current and rows:
                yield _joined(rows, types)
                rows = []
            current = part
            rows.append(data)
    if rows:
        yield _joined(rows, types)


def _joined(rows: list[bytes], types: Mapping[str, str]) -> dict[str, np.ndarray]:
    width = sum(np.dtype(t).itemsize for t in types.values())
    found: dict[str, list[np.ndarray]] = {name: [] for name in types}
    for data in rows:
        n, at = len(data) // width, 0
        for name, kind in types.items():
            found[name].append(np.frombuffer(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return {name: np.concatenate(columns) for name, columns in found.items()}
