"""Session helpers: recommended settings and the cluster-shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns joins into broadcast
# joins only when a side's measured size is under the broadcast threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``.

    Jobs that write reports, models or streaming state put them below this
    folder. On a cluster it must be configured; a local-mode session without
    it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geotally-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path below :func:`shared_dir` that no earlier run has used."""
    return f"{shared_dir(spark).rstrip('/')}/geotally/{name}-{uuid.uuid4().hex}"
