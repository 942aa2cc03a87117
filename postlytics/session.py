"""Session helpers: where jobs keep their state and how a session should be configured."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Up to this many values of a filter reach the Parquet reader one by one, where Bloom filters can rule them out.
PUSHED_VALUES = 200

# Parts of a shuffle before adaptive execution joins small ones. It never divides a part that is to be grouped, so
# with one part for each core, what a task reads would grow with the input.
SHUFFLE_PARTS = 400

# Settings every job here assumes: UTC wall clock for parsing and formatting post times, and
# adaptive execution so shuffle partition counts follow the data.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(PUSHED_VALUES),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (the redelivery filter's seen hashes) grows with the stream; RocksDB
    # keeps it on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs rely on (UTC time zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    parts = max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming checkpoints, versioned tables and lineage cuts live below it, so it must be a
    filesystem every executor can reach. Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`state_root`."""
    return f"{state_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below :func:`state_root`; returns the folder."""
    return state_root(spark)
