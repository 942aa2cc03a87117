"""Replay-safe micro-batch output on plain Parquet.

Layout below a job folder ``root``::

    root/<table>/tag=b<batch_id>-<attempt>/...   one folder per table, batch and attempt
    root/_commits/                               one row per committed batch (written last)

A micro-batch writes its tables into folders of a fresh attempt, then appends its commit
row naming that attempt. ``foreachBatch`` is at-least-once, so a batch id that already has
a commit row is skipped on replay, and folders of an attempt that never committed are never
read. Readers keep only committed attempts. One writer per root.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = T.StructType([T.StructField("v", T.LongType()), T.StructField("tag", T.StringType()),
                         T.StructField("whole", T.BooleanType())])


EVERY_TEN_SECONDS = {"processingTime": "10 seconds"}


class BatchLog:
    """Committed micro-batch versions of the tables of one streaming job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, tag: str | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if tag is None else f"{base}/tag={tag}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMITS).parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            # Nothing committed yet. Any other failure must stop the job: taken for an empty log,
            # it would restart the tables from their first state.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def is_committed(self, version: int) -> bool:
        commits = self._commits()
        return commits is not None and commits.filter(F.col("v") == version).limit(1).count() > 0

    def latest_tag(self) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.desc("v")).limit(1).first()
        return None if row is None else row["tag"]

    def tags_from_whole(self) -> list[str]:
        """Tags of the latest version committed as ``whole`` and of all after it, oldest first."""
        commits = self._commits()
        if commits is None:
            return []
        start = commits.filter("whole").agg(F.max("v")).first()[0]
        later = commits.filter(F.col("v") >= start).orderBy("v")
        return [row["tag"] for row in later.collect()]

    def begin(self, version: int) -> str:
        """A fresh attempt tag for micro-batch ``version``."""
        return f"b{int(version)}-{uuid.uuid4().hex[:8]}"

    def write_table(self, tag: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an attempt and return it read back (lineage cut)."""
        df.write.parquet(self.path(name, tag))
        return self.spark.read.parquet(self.path(name, tag))

    def commit(self, version: int | None, tag: str, whole: bool = True) -> None:
        """Make an attempt the given version. ``whole`` is false when its tables hold only what changed
        since the version before."""
        (self.spark.createDataFrame([(version, tag, whole)], _COMMITS)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_commits"))

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of one micro-batch under a fresh attempt, then commit it."""
        tag = self.begin(version)
        for name, df in tables.items():
            df.write.parquet(self.path(name, tag))
        self.commit(version, tag)

    def append(self, tables: dict[str, DataFrame]) -> None:
        """Commit rows that no micro-batch brought, for readers of all versions."""
        tag = f"a-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.parquet(self.path(name, tag))
        self.commit(None, tag)

    def read_version(self, version: int, table: str) -> DataFrame:
        """A table of one committed version."""
        tag = self._commits().filter(F.col("v") == version).first()["tag"]
        return self.spark.read.parquet(self.path(table, tag))

    def read_latest(self, table: str) -> DataFrame | None:
        tag = self.latest_tag()
        return None if tag is None else self.spark.read.parquet(self.path(table, tag))

    def read_all(self, table: str) -> DataFrame | None:
        """Union of a table's committed versions (for append-style outputs)."""
        commits = self._commits()
        if commits is None:
            return None
        df = self.spark.read.option("basePath", self.path(table)).parquet(self.path(table))
        # One small row per committed micro-batch; the join strategy is left to the planner
        # (the list grows with the stream's lifetime).
        return df.join(commits.select("tag"), "tag", "left_semi").drop("tag")


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
               wait: bool = True, output_mode: str = "append"):
    """Start ``stream.writeStream.foreachBatch(handler)`` with a checkpoint; by default
    trigger every 10 seconds. With ``wait`` the call returns when the query ends (use an
    ``availableNow`` trigger to drain what is there and stop)."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_TEN_SECONDS)).start())
    if wait:
        query.awaitTermination()
    return query
