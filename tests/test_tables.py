"""Upsert, summaries, change feeds and change application."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlytics.operators import changes as ch
from postlytics.plans.common import table

NOW = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2023, 1, 1)


def _updates(spark, rows):
    return spark.createDataFrame(
        [(seq, pid, text, T0, "2023-01", "u" + pid, "n" + pid, lang, rt, 0, 0, 0)
         for seq, pid, text, lang, rt in rows],
        "msg_offset bigint, id string, text string, created_at timestamp, month string, "
        "user_id string, username string, lang string, retweet_count bigint, "
        "reply_count bigint, like_count bigint, quote_count bigint")


def _replay(base_rows, events):
    """Brute-force replay of change events in order."""
    state = {r["id"]: r for r in base_rows}
    seen = set()
    for e in sorted(events, key=lambda e: e["change_seq"]):
        if e["change_seq"] in seen:
            continue
        seen.add(e["change_seq"])
        if e["op"] == "INSERT":
            state[e["id"]] = e
        elif e["op"] == "UPDATE" and e["id"] in state:
            state[e["id"]] = e
        elif e["op"] == "DELETE":
            state.pop(e["id"], None)
    return state


def test_apply_changes_equals_replay(spark, sf001_dir):
    base = table(spark, sf001_dir, "post_store")
    events = table(spark, sf001_dir, "post_changes")
    expected = _replay(base.collect(), events.collect())
    got = {r["id"]: r for r in ch.apply_changes(base, events).collect()}
    assert set(got) == set(expected)
    for pid, row in got.items():
        for c in ch.PAYLOAD:
            assert row[c] == expected[pid][c], (pid, c)


def test_change_feed_round_trip(spark, odd_dir):
    before = table(spark, odd_dir, "post_store_prev")
    after = table(spark, odd_dir, "post_store")
    feed = ch.change_feed(before, after, emit=tuple(c for c in after.columns if c != "id"))
    events = feed.withColumn("change_seq", F.monotonically_increasing_id())
    payload = [c for c in after.columns if c != "id"]
    rebuilt = ch.apply_changes(before, events, payload)
    assert rebuilt.exceptAll(after).count() == 0 and after.exceptAll(rebuilt).count() == 0


def test_recent_feed_equals_replay(spark, sf001_dir):
    base = table(spark, sf001_dir, "post_store")
    events = table(spark, sf001_dir, "post_changes")
    state = _replay(base.collect(), events.collect())
    inserted = {}
    for e in events.filter("op = 'INSERT'").collect():
        inserted[e["id"]] = max(inserted.get(e["id"], -1), e["change_seq"])
    by_insert = sorted((p for p in state if p in inserted), key=lambda p: -inserted[p])
    never = [p for p in state if p not in inserted]
    nulls = sorted(p for p in never if state[p]["created_at"] is None)
    dated = sorted((p for p in never if state[p]["created_at"] is not None),
                   key=lambda p: (-state[p]["created_at"].timestamp(), p))
    feed = ch.recent_feed(ch.apply_change_summary(base, ch.summarize_changes(events)), 20)
    got = [r["id"] for r in feed.orderBy("rank").collect()]
    assert got == (by_insert + nulls + dated)[:20]


def test_feed_from_changes_equals_full_feed(spark, odd_dir, sf001_dir):
    for d in (odd_dir, sf001_dir):
        base = table(spark, d, "post_store")
        summary = ch.summarize_changes(table(spark, d, "post_changes"))
        full = ch.recent_feed(ch.apply_change_summary(base, summary), 20)
        for n in (20, 5):
            quick = ch.recent_feed_from_changes(base, summary, n)
            full_n = ch.recent_feed(ch.apply_change_summary(base, summary), n)
            assert quick.exceptAll(full_n).count() == 0 and full_n.exceptAll(quick).count() == 0
        assert full.count() == 20
    # Few inserted ids: the list is refilled from the base table.
    few = summary.orderBy("id").limit(3)
    quick = ch.recent_feed_from_changes(base, few, 20)
    full = ch.recent_feed(ch.apply_change_summary(base, few), 20)
    assert quick.exceptAll(full).count() == 0 and full.exceptAll(quick).count() == 0


def test_relabelled_table_needs_no_further_correction(spark, odd_dir, scratch):
    from postlytics.operators.posts import mislabelled
    from postlytics.plans.post_reports import relabel_posts
    from postlytics.streaming.commit import BatchLog
    assert relabel_posts(spark, odd_dir, out_dir=scratch).count() > 0
    corrected = BatchLog(spark, scratch).read_latest("post_store")
    assert corrected.count() == spark.read.parquet(f"{odd_dir}/post_store.parquet").count()
    assert mislabelled(corrected).count() == 0
