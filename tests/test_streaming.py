"""Streaming jobs: micro-batch parity, restart from the checkpoint, replay safety."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import time

import pytest

from pyspark.sql import functions as F
from postlytics.operators import messages as msg
from postlytics.operators.posts import count_by_hashtag, count_by_user, hourly_volume
from postlytics.plans import batch_jobs, stream_jobs
from postlytics.plans.common import table
from postlytics.sources.messages import  read_message_stream
from postlytics.streaming import jobs
from postlytics.streaming.commit import BatchLog
from postlytics.session import apply_recommended_conf
from postlytics.streaming.store import StoredPosts, rows_of_ids, write_by_id

NOW = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
DRAIN = {"availableNow": True}


def _split(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one per future micro-batch."""
    rows = df.orderBy(order_col).withColumn("_n", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    n = rows.count()
    step = -(-n // parts)
    for i in range(parts):
        (rows.filter((F.col("_n") > i * step) & (F.col("_n") <= (i + 1) * step)).drop("_n")
         .coalesce(1).write.parquet(os.path.join(folder, f"part{i}")))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _land(spark, src, landing, name):
    spark.read.parquet(src).coalesce(1).write.parquet(os.path.join(landing, name))


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_small_micro_batch_writes_only_its_own_rows(spark, odd_dir, scratch):
    messages = table(spark, odd_dir, "post_messages")
    updates = msg.flatten_messages(msg.accepted_messages(messages), NOW)
    one_id = updates.orderBy("id").first()["id"]
    store = StoredPosts(BatchLog(spark, scratch))
    store.create(table(spark, odd_dir, "post_store"), NOW)
    store.advance(0, updates, NOW)
    store.advance(1, updates.filter(F.col("id") == one_id), NOW)
    tag = store.log.latest_tag()
    assert [r["id"] for r in spark.read.parquet(store.log.path("updates", tag)).collect()] == [one_id]
    assert not os.path.exists(store.log.path("posts", tag))


@pytest.mark.parametrize("job", [
    "store_post_stream", "stream_hashtag_counts", "stream_hourly_volume", "stream_post_changes",
    "stream_summary_counts", "stream_user_activity", "fill_empty_store"])
def test_micro_batch_is_read_from_its_files(spark, odd_dir, scratch, monkeypatch, job):
    """No task reads whole files of decoded messages from a cache."""
    def cached():
        return set(spark.sparkContext._jsc.getPersistentRDDs())
    before, commit, during = cached(), BatchLog.commit, []

    def look_and_commit(log, *args, **kwargs):
        during.append(cached() - before)
        commit(log, *args, **kwargs)
    monkeypatch.setattr(BatchLog, "commit", look_and_commit)
    getattr(stream_jobs, job)(spark, odd_dir, root=os.path.join(scratch, "job"))
    assert len(during) >= 2 and not any(during)


@pytest.mark.parametrize("job", [
    "stream_hashtag_counts", "stream_hourly_volume", "stream_post_changes", "stream_summary_counts",
    "stream_user_activity", "fill_empty_store"])
def test_larger_micro_batch_has_more_parts(spark, odd_dir, scratch, job):
    """What one task reads of a shuffle stays as it is, also in a session that asks for few parts."""
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    try:
        for size in sizes:
            spark.conf.set(size, "16k")
        getattr(stream_jobs, job)(spark, odd_dir, root=os.path.join(scratch, "job"))
    finally:
        for size in sizes:
            spark.conf.unset(size)
    parts = glob.glob(os.path.join(scratch, "job", "**", "reduced", "tag=b0-*", "part-*.parquet"), recursive=True)
    assert len(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_created_tables_stay(spark, odd_dir, scratch):
    store = StoredPosts(BatchLog(spark, scratch))
    store.create(None, NOW)
    assert store.posts().count() == 0 and store.view("summaries").count() == 0
    store.create(table(spark, odd_dir, "post_store"), NOW)
    assert store.posts().count() == 0


def test_redelivery_filter_across_batches(spark, odd_dir, scratch):
    messages = table(spark, odd_dir, "post_messages").select("msg_offset", "msg_key", "value")
    parts = _split(messages, "msg_offset", os.path.join(scratch, "parts"), 4)
    for i in (2, 3, 0, 1):
        _land(spark, parts[i], os.path.join(scratch, "landing"), f"f{i}")
        time.sleep(0.02)
    stream = read_message_stream(spark, os.path.join(scratch, "landing") + "/*", messages.schema,
                                 max_files_per_trigger=1)
    _, log = jobs.drop_redeliveries_stream(stream, os.path.join(scratch, "dedup"), DRAIN)
    kept = jobs.read_kept(log)
    first = messages.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.min("msg_offset").alias("msg_offset"))
    expected = (messages.join(first.select("msg_offset"), "msg_offset", "left_semi")
                .unionByName(messages.filter(F.col("value").isNull())))
    assert len(parts) == 4 and _same(kept, expected)


def test_uncommitted_attempt_is_invisible(spark, scratch):
    log = BatchLog(spark, os.path.join(scratch, "t"))
    df = spark.createDataFrame([(1,)], "x int")
    log.write(0, {"t": df})
    tag = log.begin(1)
    log.write_table(tag, "t", spark.createDataFrame([(2,)], "x int"))  # no commit: a crash
    assert [r["x"] for r in log.read_all("t").collect()] == [1]
    assert log.is_committed(0) and not log.is_committed(1)


def test_batch_runs_and_streamed_runs_share_a_log(spark, odd_dir, scratch):
    stream = read_message_stream(spark, os.path.join(odd_dir, "{run_metrics.parquet}"),
                                 table(spark, odd_dir, "run_metrics").schema)
    batch_jobs.batch_report(spark, odd_dir, run_log_dir=scratch)
    _, log = jobs.store_run_metrics_stream(stream, scratch, DRAIN)
    kinds = jobs.read_run_log(log).orderBy("id").collect()
    assert kinds[-1].execution_type == "batch" and len(kinds) > 1
    assert kinds[-1].records_processed == table(spark, odd_dir, "post_store").count()


def test_few_ids_reach_the_parquet_reader(spark, scratch, capsys):
    apply_recommended_conf(spark)
    rows = spark.range(100_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), F.lit(1).alias("n"))
    found = rows_of_ids(write_by_id(rows, os.path.join(scratch, "rows")), rows.limit(2).select("id"))
    assert found.count() == 2
    found.explain("formatted")
    assert "In(id, [" in capsys.readouterr().out
