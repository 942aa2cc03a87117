"""Exact clusters against a brute-force version, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm import centroids, jobs


def brute_force(vectors: np.ndarray, found: np.ndarray, rounds: int) -> tuple[np.ndarray, ...]:
    def assign():
        distances = ((vectors[:, None] - found[None]) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)
    for _ in range(rounds):
        best, _ = assign()
        found = np.stack([vectors[best == i].sum(0) // (best == i).sum() if (best == i).any() else found[i]
                          for i in range(len(found))])
    return *assign(), found


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_search_equals_brute_force_with_ties(spread):
    # A narrow spread gives many equal distances and equal centroids.
    pick = np.random.default_rng(spread)
    vectors, found = (pick.integers(-spread, spread + 1, (n, 4)) for n in (2000, 30))
    best, distance = centroids.nearest(vectors, found, centroids.neighbours(found))
    expected = ((vectors[:, None] - found[None]) ** 2).sum(2)
    assert (best == expected.argmin(1)).all() and (distance == expected.min(1)).all()


def test_clusters_equal_brute_force_and_odd_rows_take_no_part(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-50, 50, (400, 5))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1, None, 3, 4, 5], "x"), (902, [1], "x"), (903, [2 ** 40, 0, 0, 0, 0], "x")]
    table = spark.createDataFrame(rows + odd, "number long, whole array<long>, cluster string")
    members, found = centroids.cluster(table.repartition(3), F.col("number"), 12, 5, 4, "number", "whole")
    best, distance, expected = brute_force(vectors, vectors[:12], 4)
    assert {r.id: (r.cluster, r.distance) for r in members.collect()} == {
        i: (int(b), int(d)) for i, (b, d) in enumerate(zip(best, distance))}
    assert {r.cluster: r.centroid for r in found.collect()} == dict(enumerate(expected.tolist()))


def test_repeated_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (2, [4, 4])], "id long, vector array<long>")
    members, found = centroids.cluster(table, F.col("id"), 5, 2, 2)
    assert found.count() == 3 and sorted(r.distance for r in members.collect()) == [0, 0, 0]
    members, found = centroids.cluster(table.limit(0), F.col("id"), 5, 2, 2)
    assert members.count() == 0 and found.count() == 0


def test_embeddings_table(spark, small_dir, scratch):
    found = jobs.clustered_embeddings(spark, small_dir)
    per_cluster = found.groupBy("cluster", "cluster_inertia").agg(F.sum("distance").alias("sum")).collect()
    assert all(r.cluster_inertia == r["sum"] for r in per_cluster)
    assert {r[0] for r in found.select("inertia").distinct().collect()} == {sum(r["sum"] for r in per_cluster)}
    spark.read.parquet(f"{small_dir}/embeddings.parquet").limit(0).write.parquet(f"{scratch}/embeddings.parquet")
    assert jobs.clustered_embeddings(spark, scratch).collect() == []
