"""Clusters of whole-number vectors around centroids, exact in every digit.

The nearest centroid is found by Orchard's search. Each centroid lists the others, nearest first. A vector
follows the list of the nearest centroid found so far and changes to another list as soon as a centroid there
is nearer. What lies beyond twice the current distance cannot be nearer, nor can all that follows in the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.stored import stored

# Components from here on are left out: their squared distances might not fit 64 bits.
TOO_LARGE = 2 ** 26


class Neighbours(NamedTuple):
    """For each centroid, the others from near to far. ``order`` holds their numbers; a neighbour may be as
    near to a vector as the centroid itself if the vector's squared distance is above ``beyond``."""
    order: np.ndarray
    beyond: np.ndarray


def neighbours(centroids: np.ndarray) -> Neighbours:
    gaps = np.stack([_squared(centroids, one) for one in centroids])
    np.fill_diagonal(gaps, -1)
    order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
    # More than twice as far: gap > 4 * distance, both squared.
    beyond = (np.take_along_axis(gaps, order, 1) - 1) // 4
    end = np.full((len(centroids), 1), np.iinfo(np.int64).max)
    return Neighbours(np.append(order, end * 0, axis=1), np.append(beyond, end, axis=1))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray,
            lists: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one if equal, and squared distance."""
    best, place = np.zeros((2, len(vectors)), np.int64)
    distance = _squared(vectors, centroids[:1])
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    searching = np.arange(len(vectors))
    while len(searching):
        lists_of, at = best[searching], place[searching]
        go = lists.beyond[lists_of, at] < distance[searching]
        searching, centroid = searching[go], lists.order[lists_of[go], at[go]]
        place[searching] += 1
        fresh = ~visited[searching, centroid]
        rows, centroid = searching[fresh], centroid[fresh]
        visited[rows, centroid] = True
        found = _squared(vectors[rows], centroids[centroid])
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (centroid < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows], place[rows] = centroid[nearer], found[nearer], 0
    return best, distance


def _rows(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dimensions)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Mean of each centroid's vectors, rounded down; a centroid without vectors stays.

    Each partition adds up one row for each centroid; Spark sums these number by number.
    """
    k, dimensions = centroids.shape
    lists = neighbours(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            rows = _rows(batch.column(0), dimensions)
            best, _ = nearest(rows, centroids, lists)
            np.add.at(total, best, np.column_stack((rows, np.ones(len(rows), np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         names=["place", "value"])

    found = (vectors.select("vector").mapInArrow(sums, "place long, value long")
             .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(k * (dimensions + 1), np.int64)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    total = total.reshape(k, dimensions + 1)
    members = total[:, -1:]
    return np.where(members > 0, total[:, :-1] // np.maximum(members, 1), centroids)


class Clusters(NamedTuple):
    """``members``: ``id``, ``cluster`` and squared ``distance`` of every vector. ``centroids``: ``cluster``
    and ``centroid``, one row each."""
    members: DataFrame
    centroids: DataFrame


def cluster(vectors: DataFrame, first: Column, k: int, dimensions: int, rounds: int, id: str = "id",
            vector: str = "vector") -> Clusters:
    """Assign every vector to one of ``k`` centroids after ``rounds`` of moving these to their means.

    ``vector`` is an array of whole numbers below 2 ** 26 in size; vectors that are null, hold a null or a
    larger number, or have other than ``dimensions`` components take no part. The centroids start as the
    ``k`` vectors with the smallest ``first`` (nulls last, then by id and vector), or as all if there are
    fewer. Repeated rows count each. The driver and every task hold ``k`` centroids and their ``k`` lists.
    """
    numbers = F.col(vector).cast("array<long>")
    fits = F.coalesce((F.size(numbers) == dimensions)
                      & F.forall(numbers, lambda x: x.isNotNull() & x.between(-TOO_LARGE, TOO_LARGE)),
                      F.lit(False))
    rows = stored(vectors.filter(fits).select(F.col(id).alias("id"), first.alias("first"),
                                              numbers.alias("vector")), "vectors")
    start = rows.orderBy(F.col("first").asc_nulls_last(), "id", "vector").limit(k).collect()
    spark = vectors.sparkSession
    centroids = np.array([row["vector"] for row in start], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if start else 0):
        centroids = _moved(rows, centroids)
    lists = neighbours(centroids) if start else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(_rows(batch.column(1), dimensions), centroids, lists)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)],
                names=["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    members = rows.select("id", "vector").mapInArrow(assign, f"id {kind}, cluster int, distance long")
    return Clusters(stored(members, "clusters"), spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(centroids)], "cluster int, centroid array<long>"))
