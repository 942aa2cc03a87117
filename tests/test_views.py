"""Search, sorting and list views."""

from __future__ import annotations

import datetime as dt

from postlytics.operators import views
from postlytics.operators.sequence import assign_sequence
from postlytics.plans.common import table


def _posts(spark, rows):
    return spark.createDataFrame(rows, "id string, user_id string, month string, "
                                       "created_at timestamp, text string")


def test_sort_by_user_collation_nulls_last_ties_by_id(spark):
    t = dt.datetime(2023, 1, 1)
    rows = [("6", "User_3", "m", t, ""), ("1", "user_2", "m", t, ""), ("2", "b", "m", t, ""),
            ("3", "A", "m", t, ""), ("4", "user_10", "m", t, ""), ("5", None, "m", t, ""),
            ("0", "b", "m", t, "")]
    asc = [r["id"] for r in views.sort_posts(_posts(spark, rows), "user_id", True)
           .orderBy("rank").collect()]
    assert asc == ["3", "0", "2", "4", "1", "6", "5"]
    desc = [r["id"] for r in views.sort_posts(_posts(spark, rows), "user_id", False)
            .orderBy("rank").collect()]
    assert desc == ["6", "1", "4", "0", "2", "3", "5"]
    other = [r["id"] for r in views.sort_posts(_posts(spark, rows), "text", True)
             .orderBy("rank").collect()]
    assert other == sorted(other)


def test_search_terms_are_literal(spark):
    rows = [("1", "user_1", "2023-01", None, "50% off"), ("2", "user_10", "2023-02", None, None),
            ("3", None, None, None, None), ("4", "userx1", "2023-01", None, "a_b")]
    df = _posts(spark, rows)

    def ids(term):
        return sorted(r["id"] for r in views.search_posts(df, term).collect())
    assert ids("USER_1") == ["1", "2"]
    assert ids("%") == ["1"]
    assert ids("_") == ["1", "2", "4"]
    assert ids("2023-01") == ["1", "4"]
    assert ids("") == ["1", "2", "4"]


def test_sequence_matches_row_number(spark, odd_dir):
    posts = table(spark, odd_dir, "post_store")
    got = assign_sequence(posts.select("id"), ["id"], "n", start=1, partitions=3)
    ranked = sorted(r["id"] for r in posts.select("id").collect())
    assert [r["id"] for r in got.orderBy("n").collect()] == ranked
    assert [r["n"] for r in got.orderBy("n").collect()] == list(range(1, len(ranked) + 1))


def test_sort_is_globally_ordered(spark, sf001_dir):
    from pyspark.sql import functions as F
    posts = table(spark, sf001_dir, "post_store")
    ranked = views.sort_posts(posts, "user_id", True)
    assert ranked.count() == posts.count()
    a, b = ranked.alias("a"), ranked.alias("b")
    pairs = a.join(b, F.col("b.rank") == F.col("a.rank") + 1)
    ua, ub = F.collate(F.col("a.user_id"), "UNICODE"), F.collate(F.col("b.user_id"), "UNICODE")
    in_order = (F.col("b.user_id").isNull() & (F.col("a.user_id").isNotNull()
                                               | (F.col("a.id") < F.col("b.id")))) | (
        F.col("a.user_id").isNotNull() & F.col("b.user_id").isNotNull()
        & ((ua < ub) | ((ua == ub) & (F.col("a.id") < F.col("b.id")))))
    assert pairs.filter(~in_order).count() == 0
    assert [r[0] for r in ranked.select("rank").orderBy("rank").collect()] == \
        list(range(1, posts.count() + 1))
