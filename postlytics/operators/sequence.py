"""Gap-free ordinals over a total order without a single-partition window.

The rows are range-partitioned on the order, sorted inside each partition and written to the
checkpoint folder (cutting lineage so a lost executor cannot renumber them); one small pass
counts rows per partition, and each row gets its partition's offset plus its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.session import ensure_checkpoint_dir


def assign_sequence(df: DataFrame, order: Sequence[Column | str], name: str,
                    start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (ties would make the numbering arbitrary).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count, adaptive execution may merge adjacent (small) ranges.
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    ranged = (ranged
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(ranged.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    # One row per partition: tiny, bounded by the partition count.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mono").alias("_first")).collect()
    offsets, running = [], start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running - row["_first"]))
        running += row["_n"]
    if not offsets:
        return ranged.drop("_part", "_mono").withColumn(name, F.lit(None).cast("bigint"))
    shifts = df.sparkSession.createDataFrame(offsets, "_part int, _shift bigint")
    return (ranged.join(F.broadcast(shifts), "_part")
            .withColumn(name, (F.col("_mono") + F.col("_shift")).cast("bigint"))
            .drop("_part", "_mono", "_shift"))
