"""Merkle manifest against a plain tree, on small rows built here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm import jobs, merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the joined digests before and after its own at each level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, covered = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(digest(*run))
            covered.append(sum(below[start:start + 3], []))
        nodes, below = above, covered
    return nodes[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 28, 82])
def test_closed_form_finds_every_node_of_the_log(leaves):
    levels = merkle.levels_above(leaves)
    log = merkle.completion_order([digest(str(i)) for i in range(leaves)], levels)
    nodes, seen = [digest(str(i)) for i in range(leaves)], []
    for level in range(levels + 1):
        places = merkle.log_places(np.arange(len(nodes)), level, leaves).tolist()
        assert [log[place] for place in places] == nodes
        seen += places
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    assert sorted(seen) == list(range(len(log)))


@pytest.mark.parametrize("levels", [7, 2])
def test_proofs_equal_a_plain_tree(spark, levels):
    # Two levels for a builder make several layers out of few rows.
    rows = ([(i, "hot") for i in range(100)] + [(i, None) for i in range(200, 211)] + [(300, "é")]
            + [(None, "z"), (5, "z"), (5, "z")])
    table = spark.createDataFrame(rows, "id long, tree string").withColumn(
        "digest", merkle.row_digest(F.col("id"), F.col("tree")))
    manifest = merkle.build(table.repartition(5), "tree", "id", "digest", levels)

    def leaf(row):
        return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])
    groups = [[r for r in rows if r[1] == g] for g in (None, "hot", "z", "é")]
    trees = [plain_tree([leaf(r) for r in sorted(g, key=lambda r: (r[0] is not None, r[0] or 0))])
             for g in groups]
    root, top = plain_tree([t[0] for t in trees])
    assert manifest.root == root
    found = merkle.proofs(manifest).withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).collect()
    expected = [(r, t[0], p + up) for g, t, up in zip(groups, trees, top)
                for r, p in zip(sorted(g, key=lambda r: (r[0] is not None, r[0] or 0)), t[1])]
    assert sorted(map(repr, (((r.id, r.tree), r.subroot, [tuple(x) for x in r.path]) for r in found))
                  ) == sorted(map(repr, expected))
    assert {r.folded for r in found} == {root}


def test_lost_line_breaks_are_found(spark, odd_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = jobs.verified_documents(spark, odd_dir).collect()
    assert len(found) == len(docs)
    checksum = {r[0]: r[1] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select(
        "doc_id", F.crc32(F.col("doc_id").cast("string"))).collect()}
    for row in found:
        lost = checksum[row.doc_id] % 2 == 0 and "\n" in (docs[row.doc_id].text or "")
        assert row.verified == (not lost) == (row.folded_root == row.root)


def test_manifest_of_nothing_and_of_one_row(spark):
    table = spark.createDataFrame([(1, "a", "x")], "id long, tree string, place string").withColumn(
        "digest", merkle.row_digest(F.col("id")))
    empty = merkle.build(table.limit(0), "tree", "id", "digest")
    assert empty.root is None and merkle.proofs(empty).collect() == []
    # A single leaf is its own root; columns named like the manifest's own are kept.
    one = merkle.build(table, "tree", "id", "digest")
    row = merkle.proofs(one).first()
    assert one.root == row.digest == row.subroot and row.path == [] and row.place == "x"
