"""Winnowed fingerprints of documents, and how far an edit changes them.

A text is hashed in overlapping grams of ``GRAM`` characters. In every window
of ``WINDOW`` grams the smallest hash is kept, the rightmost where several are
equal, with its position. Two texts that share a passage of ``GRAM + WINDOW - 1``
characters therefore share a hash, wherever the passage stands. Short texts get
a smaller window, so that several of their hashes are kept and some outlast an
edit; a smaller window keeps all that a larger one does, so the rule still holds.
Texts of less than two grams' length also keep all their grams of ``SHORT_GRAM``
characters, as an edit may leave no longer one whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.storage import partitions
from geotally.llm.wordhash import RunHashes, anchors

GRAM, WINDOW, SHORT_GRAM = 9, 56, 3
#: A text has at least so many windows' lengths of grams, if it has as many grams.
LEAST_WINDOWS = 8
_NO_ID = -(2**63)
_RECORD = np.dtype([("hash", ">u4"), ("gap", "u1")])
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def winnow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions, for a text given as code points.

    A text shorter than a gram is one gram. An empty text has no hashes.
    """
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    runs = RunHashes(points.astype(np.uint64) + np.uint64(1))
    grams = runs.every(min(GRAM, len(points)))
    chosen = anchors(grams, min(WINDOW, max(len(grams) // LEAST_WINDOWS, 1)))
    chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])]
    kept = grams[chosen]
    if SHORT_GRAM < len(points) < 2 * GRAM:
        short = runs.every(SHORT_GRAM)
        kept, chosen = np.append(kept, short), np.append(chosen, np.arange(len(short)))
        order = np.argsort(chosen, kind="stable")
        kept, chosen = kept[order], chosen[order]
    return (kept >> np.uint64(32)).astype(np.uint32), chosen


def encoded(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: for each kept hash 8 hex digits, then 2 for the distance from the position before."""
    record = np.empty(len(hashes), _RECORD)
    record["hash"], record["gap"] = hashes, np.diff(positions, prepend=0)
    return record.tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared among all distinct hashes of two fingerprints; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def _points(text: bytes | None) -> np.ndarray:
    return np.frombuffer((text or b"").decode().encode("utf-32-le"), "<u4")


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprints of each document and of its edit, from documents in order.

    Only the document before is kept between rows. A row marked ``closing``
    ends its bucket: it serves as the last document's successor.
    """
    before = None
    for batch in batches:
        rows = []
        for bucket, closing, doc_id, text in zip(batch["bucket"], batch["closing"], batch["place"], batch["text"]):
            if closing and (before is None or before[0] != bucket):
                continue
            points = _points(text)
            hashes, positions = winnow(points)
            if before is not None and before[0] == bucket:
                _, old_id, old, old_hashes, old_positions = before
                cut = len(old) // 4
                edited = np.concatenate([old[: len(old) - cut], points[:cut]])
                new_hashes, new_positions = winnow(edited)
                rows.append(
                    (
                        None if old_id == _NO_ID else old_id,
                        len(old),
                        hashlib.sha256(edited.tobytes().decode("utf-32-le").encode()).hexdigest(),
                        encoded(old_hashes, old_positions),
                        encoded(new_hashes, new_positions),
                        likeness(old_hashes, new_hashes),
                        likeness(old_hashes, hashes),
                    )
                )
            before = None if closing else (bucket, doc_id, points, hashes, positions)
        if rows:
            found = pd.DataFrame(rows, columns=[f.split()[0] for f in RESULT.split(", ")])
            yield found.astype({"doc_id": "Int64"})


def fingerprints_after_edit(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document and of its edited text, and their likeness (columns ``RESULT``).

    The edit replaces the last quarter of a text's code points (rounded down)
    by the first as many, or all, of the next document by ``doc_id``; the first
    document follows the last. ``near_next`` compares with the next document
    itself. A null text is empty; rows with the same id are ordered by text, and
    rows without one come first.

    The documents are cut into ranges of ids, one for each task. The first
    document of each range is also sent to the range before it, where it ends
    the last document's edit.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("place"), F.col("text").cast("binary").alias("text"))
    n = partitions(docs.sparkSession)
    ranges = rows.select("place").repartitionByRange(n, "place").groupBy(F.spark_partition_id().alias("range"))
    lows = np.array(sorted(r["low"] for r in ranges.agg(F.min("place").alias("low")).collect()), np.int64)

    @F.pandas_udf("array<int>")
    def buckets(place: pd.Series) -> pd.Series:
        """The row's range; for the first row of a range also the one before."""
        own = np.searchsorted(lows, place, side="right") - 1
        return pd.Series([[i, (i - 1) % len(lows)] if lows[i] == p else [i] for i, p in zip(own, place)])

    placed = rows.select("place", "text", F.posexplode(buckets("place")).alias("closing", "bucket"))
    placed = placed.withColumn("closing", F.col("closing") == 1)
    ordered = placed.repartition(n, "bucket").sortWithinPartitions("bucket", "closing", "place", "text")
    return ordered.mapInPandas(_follow, RESULT)
