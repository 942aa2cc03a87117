"""Named Parquet tables below a base folder (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_path(base_dir: str, name: str) -> str:
    """A path a file stream source accepts for a table that may be a single file."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"
