"""Merkle manifest of a dataset: one digest that commits to every row, and a short proof for each row.

Rows are leaves of one tree for each group, in a given order; the roots of the groups are leaves of a last
tree. Up to three neighbours become one node, level by level, until one remains.

Builders take aligned runs of 3 ** 7 leaves each. A builder appends every node to its log as soon as the node
is complete, so a node follows all nodes below it, and its place in the log has a closed form. The roots of
builders are the leaves of the next layer of builders. A proof reads the siblings of a row at these places,
layer by layer; no node is searched for.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.llm.stored import stored
from postlytics.operators.sequence import assign_sequence

FAN = 3
# Levels that one builder completes, over up to 2,187 leaves.
LEVELS = 7
DIGEST = 64


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each with its length before it, so that no two rows look alike to it."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(framed, values)).cast("binary"), 256)


def levels_above(leaves: int) -> int:
    """Levels of nodes over this many leaves until one remains."""
    level = 0
    while FAN ** level < leaves:
        level += 1
    return level


def completion_order(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < FAN and i < len(leaves):
                break
            node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            waiting[level + 1].append(node)
            log.append(node)
    return log


def log_places(nodes: np.ndarray, level: int, leaves: int) -> np.ndarray:
    """Places of the given nodes of a level in a log over this many leaves.

    A node is complete with its last leaf. That leaf comes after all earlier leaves and the nodes that these
    completed, and the node comes ``level`` places later.
    """
    last = np.minimum((nodes + 1) * FAN ** level, leaves) - 1
    return last + sum(last // FAN ** k for k in range(1, levels_above(leaves))) + level


_STEP = T.StructType().add("before", T.StringType()).add("after", T.StringType())
_LOG = (T.StructType().add("tree", T.LongType()).add("block", T.LongType()).add("size", T.LongType())
        .add("root", T.StringType()).add("nodes", T.BinaryType()))


class Manifest(NamedTuple):
    """``layers`` holds the leaves and the logs of each layer of builders, from the rows upwards; ``groups``
    each group's ``tree`` and ``subroot``; ``root`` is null for an empty table. A builder completes up to
    ``levels`` levels."""
    layers: list[tuple[DataFrame, DataFrame]]
    groups: DataFrame
    root: str | None
    levels: int


def _layers(leaves: DataFrame, levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """Builders over ``leaves``, over their roots, and so on until each tree has one root.

    ``leaves`` has ``tree``, ``place`` (from 0), ``size`` (leaves of the tree), ``digest`` and ``row``.
    """
    def build_one(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        log = completion_order(table["digest"].to_pylist(),
                               min(levels_above(table["size"][0].as_py()), levels))
        return pa.table([table["tree"][:1], table["block"][:1], table["size"][:1], pa.array([log[-1]]),
                         pa.array(["".join(log).encode()])], names=_LOG.names)

    layers, capacity = [], FAN ** levels
    while True:
        leaves = leaves.withColumn("block", F.floor(F.col("place") / capacity))
        logs = stored(leaves.select("tree", "block", "place", "size", "digest")
                      .groupBy("tree", "block").applyInArrow(build_one, _LOG), "manifest_log")
        layers.append((leaves, logs))
        if (logs.agg(F.max("size")).first()[0] or 0) <= capacity:
            return layers
        leaves = logs.select("tree", F.col("block").alias("place"),
                             F.ceil(F.col("size") / capacity).alias("size"),
                             F.col("root").alias("digest"), F.struct("tree", "block").alias("row"))


def build(rows: DataFrame, group: str, order: str, digest: str, levels: int = LEVELS) -> Manifest:
    """Manifest of ``rows``, whose digests are in column ``digest``.

    Each value of ``group`` has a tree of its own, with leaves in the order of ``order``, then of the digest.
    Groups come in the order of their values. Nulls come first in both and are values like others. Repeated
    rows are leaves each. All columns of ``rows`` are kept for :func:`proofs`.
    """
    packed = rows.select(F.col(group).alias("group"), F.col(order).alias("order"),
                         F.col(digest).alias("digest"), F.struct(*map(_named, rows.columns)).alias("row"))
    numbered = assign_sequence(packed, [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(),
                                        "digest"], "at")
    groups = stored(numbered.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("size")),
                    "manifest_groups")
    of_group = groups.withColumnRenamed("group", "of")
    leaves = numbered.join(of_group, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("tree")).alias("place"), "size", "digest", "row")
    layers = _layers(leaves, levels)
    roots = layers[-1][1].select("tree", F.col("root").alias("subroot"))
    n_groups = groups.count()
    top = _layers(assign_sequence(roots, ["tree"], "place").select(
        F.lit(-1).cast("long").alias("tree"), "place", F.lit(n_groups).cast("long").alias("size"),
        F.col("subroot").alias("digest"),
        F.struct("tree", F.lit(0).cast("long").alias("block")).alias("row")), levels)
    root = top[-1][1].select("root").first()
    return Manifest(layers + top, roots, root and root[0], levels)


def _named(column: str) -> Column:
    return F.col(f"`{column}`")


def _siblings(leaves: pa.Table, section: pa.Table, most: int) -> pa.Table:
    """``row`` and path of all leaves of a builder: at each level the digests before and after its own."""
    size, text = leaves.num_rows, section["nodes"][0].as_py().decode()
    levels = min(levels_above(section["size"][0].as_py()), most)
    before, after, first = [], [], []
    for level in range(levels):
        first.append(len(before))
        places = log_places(np.arange(-(-size // FAN ** level)), level, size) * DIGEST
        nodes = [text[at:at + DIGEST] for at in places.tolist()]
        for i in range(len(nodes)):
            run = i - i % FAN
            before.append("".join(nodes[run:i]))
            after.append("".join(nodes[i + 1:run + FAN]))
    places = leaves["place"].to_numpy() % FAN ** most
    steps = [first[level] + places // FAN ** level for level in range(levels)]
    for above in section["path"][0].as_py() or ():
        steps.append(np.full(size, len(before)))
        before.append(above["before"])
        after.append(above["after"])
    pool = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                      names=_STEP.names)
    flat = np.column_stack(steps).ravel() if steps else np.empty(0, np.int64)
    path = pa.ListArray.from_arrays(pa.array((np.arange(size + 1) * len(steps)).astype(np.int32)),
                                    pool.take(pa.array(flat)))
    subroot = pa.array([section["subroot"][0].as_py()] * size, pa.string())
    return pa.table([leaves["row"], path, subroot], names=["row", "path", "subroot"])


def proofs(manifest: Manifest) -> DataFrame:
    """Every row of the manifest with its ``subroot`` and ``path``: from the leaf to the root, the digests
    ``before`` and ``after`` its own in each run. :func:`fold` leads from a leaf to the root."""
    above, most = None, manifest.levels
    for leaves, logs in reversed(manifest.layers):
        sections = logs.select("tree", "block", "size", "nodes")
        if above is None:
            sections = sections.withColumn("path", F.lit(None).cast(T.ArrayType(_STEP)))
        else:
            sections = sections.join(above.select("row.*", "path"), ["tree", "block"])
        sections = sections.join(manifest.groups, "tree", "left")
        schema = (T.StructType().add(leaves.schema["row"]).add("path", T.ArrayType(_STEP))
                  .add("subroot", T.StringType()))
        above = (leaves.select("tree", "block", "place", "row").groupBy("tree", "block")
                 .cogroup(sections.groupBy("tree", "block")).applyInArrow(
                     lambda own, section: _siblings(own, section, most), schema))
    return above.select("row.*", "path", "subroot")


def fold(leaf: Column, path: Column) -> Column:
    """Root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))
