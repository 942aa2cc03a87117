"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from postlytics.operators import posts as po
from postlytics.plans.common import table
from postlytics.plans.post_reports import SPANS, report_any_span


def _within_rank(values, got, q):
    vals = sorted(values)
    n = len(vals)
    exact = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_distinct_users(spark, sf001_dir):
    posts = table(spark, sf001_dir, "post_store")
    exact = {r["month"]: r for r in po.distinct_users_by_month(posts).collect()}
    approx = {r["month"]: r for r in po.approx_distinct_users_by_month(posts).collect()}
    assert set(exact) == set(approx)
    for m, r in exact.items():
        assert abs(approx[m]["approx_users"] - r["users"]) <= 0.05 * r["users"]
        assert approx[m]["posts"] == r["posts"]


def test_retweet_quantiles(spark, sf001_dir):
    posts = table(spark, sf001_dir, "post_store")
    groups = collections.defaultdict(list)
    for r in posts.filter(F.col("retweet_count").isNotNull()).collect():
        groups[r["lang"]].append(r["retweet_count"])
    rows = po.approx_retweet_quantiles_by_language(posts).collect()
    assert len(rows) == len(groups)
    for r in rows:
        assert r["n"] == len(groups[r["lang"]])
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(groups[r["lang"]], r[c], q)


def test_heavy_hitters(spark, sf001_dir):
    posts = table(spark, sf001_dir, "post_store")
    exact = {r["hashtag"]: r["count"] for r in po.count_by_hashtag(posts).collect()}
    total = sum(exact.values())
    got = {r["hashtag"]: r["approx_count"] for r in po.approx_top_hashtags(posts).collect()}
    for tag, c in exact.items():
        if c >= 0.001 * total:
            assert tag in got
    for tag, c in got.items():
        assert exact[tag] >= 0.0005 * total
        assert abs(c - exact[tag]) <= 0.0005 * total


def test_spans_from_hourly_summaries(spark, sf001_dir):
    posts = table(spark, sf001_dir, "post_store").filter("created_at is not null").cache()
    empty = (dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2000, 1, 2, tzinfo=dt.timezone.utc))
    found = collections.defaultdict(dict)
    rows = report_any_span(spark, sf001_dir, (*SPANS, empty)).collect()
    for r in rows:
        found[r.span_start.replace(tzinfo=None), r.kind][r.name] = r.amount
    assert len(rows) == sum(map(len, found.values()))
    for start, end in (*SPANS, empty):
        part = posts.filter(F.col("created_at").between(start, end) & (F.col("created_at") < F.lit(end)))
        key = start.replace(tzinfo=None)
        assert found[key, "posts"] == {None: part.count()}
        authors = part.select("user_id").dropna().distinct().count()
        assert abs(found[key, "authors"][None] - authors) <= 0.05 * authors
        tags = {r["hashtag"]: r["count"] for r in po.count_by_hashtag(part).collect()}
        users = {r["username"]: r["count"] for r in part.dropna(subset="username").groupBy("username").count().collect()}
        for kind, exact in (("hashtag", tags), ("user", users)):
            total, got = sum(exact.values()), found[key, kind]
            assert {name for name, n in exact.items() if n >= 0.001 * total} <= set(got)
            assert all(exact[name] >= 0.0005 * total for name in got)
            assert all(abs(exact[name] - n) <= 0.0005 * total for name, n in got.items())
