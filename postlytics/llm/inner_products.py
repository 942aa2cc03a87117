"""Exact top-k search by inner product, over vectors sorted by length.

All vectors are rotated by the singular vectors of the whole table, which puts most of their length
into the first dimensions. Candidates lie in blocks by descending length. A task takes a block of
queries through its share of the candidate blocks, longest first, and keeps each query's best k:

* once |query| * |longest of the block| cannot reach a query's k-th score, neither can what follows;
* inside a block, the product over the first dimensions plus the Cauchy-Schwarz bound of the rest
  drops most candidates, and only the remaining ones are scored in full, on the unrotated vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from postlytics.llm.stored import stored

# Vectors in a block of candidates, queries in a block, and candidate blocks that one block of queries
# meets in one task.
BLOCK, QUERIES, BLOCKS_PER_TASK = 2048, 4096, 4
# Rounding of rotated products, relative to the product of lengths.
ROUNDING = 1e-9


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), sizes[0])
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = flat
    return rows


def rotation(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Right singular vectors of the table, from its sum of outer products.

    Each partition adds up one matrix; Spark sums them element by element.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            rows = _matrix(batch.column(0))
            total[:rows.shape[1], :rows.shape[1]] += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = (vectors.select("vector").mapInArrow(products, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(dimensions * dimensions)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    _, turned = np.linalg.eigh(total.reshape(dimensions, dimensions))
    return np.ascontiguousarray(turned[:, ::-1])


_PACKED = (T.StructType().add("block", T.LongType()).add("longest", T.DoubleType())
           .add("ids", T.BinaryType()).add("vectors", T.BinaryType()))


def _packed(vectors: DataFrame, size: int, dimensions: int) -> DataFrame:
    """Rows packed into blocks of up to ``size``, in the order in which they come."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                rows = np.zeros((len(part), dimensions))
                found = _matrix(part.column(1))
                rows[:, :found.shape[1]] = found
                ids = part.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0])]), pa.array([float(np.linalg.norm(rows, axis=1).max())]),
                     pa.array([ids.tobytes()]), pa.array([rows.tobytes()])], names=_PACKED.names)

    return vectors.select("id", "vector").mapInArrow(pack, _PACKED)


def all_finite(vector: Column) -> Column:
    """Whether an array of numbers is there and has no null, infinite or NaN component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) != float("inf"))), F.lit(False))


class _Best:
    """The best k candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, turned: np.ndarray, head: int):
        self.ids, self.vectors, self.k, self.head = ids, vectors, k, head
        self.lengths = np.linalg.norm(vectors, axis=1)
        rotated = vectors @ turned
        self.first, self.rest = rotated[:, :head], np.linalg.norm(rotated[:, head:], axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), -1, np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray, longest: float, turned: np.ndarray) -> None:
        least = self.scores[:, -1] - ROUNDING * self.lengths * longest
        open_ = np.flatnonzero(self.lengths * longest >= least)
        if not len(open_):
            return
        rotated = vectors @ turned
        bound = self.first[open_] @ rotated[:, :self.head].T
        bound += np.outer(self.rest[open_], np.linalg.norm(rotated[:, self.head:], axis=1))
        for i, query in enumerate(open_):
            may = np.flatnonzero((bound[i] >= least[query]) & (ids != self.ids[query]))
            if not len(may):
                continue
            scores = np.append(self.scores[query], vectors[may] @ self.vectors[query])
            found = np.append(self.found[query], ids[may])
            best = np.lexsort((found, -scores))[:self.k]
            self.scores[query], self.found[query] = scores[best], found[best]

    def rows(self) -> pa.RecordBatch:
        # Places still empty have a score of minus infinity.
        query, rank = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(self.found[query, rank]),
             pa.array(self.scores[query, rank])], names=["query_id", "id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int, id: str = "id",
                 vector: str = "vector", head: int = 16) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows.

    ``vector`` is an array of numbers; vectors that are null or hold a null, infinite or NaN component
    take no part. Shorter vectors count as filled up with zeros. Queries are the rows for which
    ``is_query`` is true. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, equal scores in
    the order of ``id``; fewer rows where there are fewer candidates. A row whose id equals the query's
    is not its candidate, and ids that are null take no part. Rows repeated whole count once. Exact
    while scores are whole numbers below 2 ** 53, otherwise up to rounding.
    """
    numbers = F.col(vector).cast("array<double>")
    rows = stored(vectors.filter(F.col(id).isNotNull() & all_finite(numbers))
                  .select(F.col(id).cast("long").alias("id"), is_query.alias("is_query"),
                          numbers.alias("vector"))
                  .distinct()
                  .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0),
                                                           lambda total, x: total + x * x))), "vectors")
    dimensions, n_rows, n_queries = rows.agg(
        F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*"), F.count_if("is_query")).first()
    turned, head = rotation(rows, dimensions), min(head, dimensions)
    by_length = rows.repartitionByRange(F.col("length").desc(), "id").sortWithinPartitions(
        F.col("length").desc(), "id")
    queries = stored(_packed(rows.filter("is_query").repartition(n_queries // QUERIES + 1), QUERIES,
                             dimensions), "queries")
    shares = n_rows // (BLOCK * BLOCKS_PER_TASK) + 1
    groups = n_queries // QUERIES + 1
    # Every group of queries meets every share of the candidates. Blocks of all lengths fall to each
    # share, so each soon knows good scores.
    def all_numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own_number(n: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")

    asked = queries.select(own_number(groups).alias("group"), all_numbers(shares).alias("share"),
                           F.lit(True).alias("asks"), "longest", "ids", "vectors")
    offered = _packed(by_length, BLOCK, dimensions).select(
        all_numbers(groups).alias("group"), own_number(shares).alias("share"),
        F.lit(False).alias("asks"), "longest", "ids", "vectors")
    met = (asked.unionByName(offered).repartition("group", "share")
           .sortWithinPartitions("group", "share", F.col("asks").desc(), F.col("longest").desc()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asking = None, []
        for batch in batches:
            for group, share, asks, longest, ids, block in zip(*batch.columns):
                if current != (group.as_py(), share.as_py()):
                    yield from (best.rows() for best in asking)
                    current, asking = (group.as_py(), share.as_py()), []
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                block = np.frombuffer(block.as_buffer()).reshape(-1, dimensions)
                if asks.as_py():
                    asking.append(_Best(ids, block, k, turned, head))
                for best in [] if asks.as_py() else asking:
                    best.add(ids, block, longest.as_py(), turned)
        yield from (best.rows() for best in asking)

    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (met.mapInArrow(search, "query_id long, id long, score double")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
