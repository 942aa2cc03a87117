"""Shared job parameters and helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlytics.session import apply_recommended_conf
from postlytics.sources.tables import read_table

UTC = dt.timezone.utc
# Processing clock of the store, upsert and summary jobs.
STORE_NOW = dt.datetime(2024, 8, 1, 0, 0, 0, tzinfo=UTC)
# Creation time given to CSV records whose timestamp does not parse.
CSV_TIME_FALLBACK = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=UTC)
# Rows stamped after this instant are deleted by the reset job.
RESET_CUTOFF = dt.datetime(2004, 10, 3, 0, 0, 0, tzinfo=UTC)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a table under the settings the jobs assume."""
    apply_recommended_conf(spark)
    return read_table(spark, base_dir, name)
