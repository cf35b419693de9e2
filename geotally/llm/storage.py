"""Reading tables, storing intermediate ones in the folder that the whole cluster shares, and sampling them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geotally.session import new_output_dir
from geotally.sources.tables import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written table.

    The result no longer depends on the executors that computed it, and is
    computed once however often it is used.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The number of tasks that the session deals shuffled rows to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ``benchmark`` table."""
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def hashed_sample(rows: DataFrame, size: int) -> list[Row]:
    """About ``size`` of ``rows``, at most: those with the smallest hash of their ``doc_id``, in its order.

    The rows are counted first and only a share of them, by hash, is sorted, so
    what reaches Spark's driver is about twice the sample at every size of the
    table. Rows with equal ids, or without one, are taken or left together
    until the sample is full.
    """
    place = F.xxhash64("doc_id")
    # Hashes spread evenly over all signed 64-bit numbers.
    share = min(1.0, 2 * size / max(rows.count(), 1))
    near = rows.where(place < F.lit(int(share * 2**64) - 2**63)) if share < 1 else rows
    return near.orderBy(place, *sorted(set(rows.columns) - {"doc_id"})).limit(size).collect()
