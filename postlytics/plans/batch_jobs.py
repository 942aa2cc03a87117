"""Batch maintenance jobs: the relabelling report and the table reset."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import sentiment_label
from postlytics.operators.erasure import erase_authors, post_sources
from postlytics.operators.summaries import refresh_summaries
from postlytics.plans.common import RESET_CUTOFF, STORE_NOW, table
from postlytics.plans.message_reports import DECODED_MESSAGES_SQL
from postlytics.schemas import RUN_METRICS
from postlytics.session import ensure_checkpoint_dir, new_run_dir, state_root
from postlytics.streaming.commit import BatchLog
from postlytics.streaming.jobs import append_run, create_run_log


def report_counts(posts: DataFrame) -> DataFrame:
    """Counts by month, language, computed label and in total, from one scan.

    Each row is expanded to one (grouping, key) pair per grouping and counted with a
    partial aggregate; grouping 'total' has a null key.
    """
    labelled = posts.select("month", "lang", sentiment_label("text").alias("sentiment"))
    pairs = F.array(
        F.struct(F.lit("month").alias("grouping"), F.col("month").alias("key")),
        F.struct(F.lit("lang").alias("grouping"), F.col("lang").alias("key")),
        F.struct(F.lit("sentiment").alias("grouping"), F.col("sentiment").alias("key")),
        F.struct(F.lit("total").alias("grouping"), F.lit(None).cast("string").alias("key")))
    return (labelled.select(F.inline(pairs)).groupBy("grouping", "key")
            .agg(F.count(F.lit(1)).alias("post_count")))


def batch_report(spark: SparkSession, base_dir: str, run_log_dir: str | None = None,
                 out_dir: str | None = None, accuracy: float | None = None) -> DataFrame:
    """Relabel every stored post, count by month, language, label and in total, print the
    tables and append one 'batch' run row to the run log that the metrics stream keeps in
    ``run_log_dir``. An empty table logs no run."""
    log = create_run_log(spark, run_log_dir or f"{state_root(spark)}/run_log")
    return report_posts(table(spark, base_dir, "post_store"), log,
                        out_dir or new_run_dir(spark, "batch-report"), accuracy=accuracy)


def report_posts(posts: DataFrame, log: BatchLog, out: str, run_id: str | None = None,
                 accuracy: float | None = None) -> DataFrame:
    """:func:`batch_report` of any post table. A run with an id that the log has is not logged again."""
    spark = posts.sparkSession
    started = time.monotonic()
    report_counts(posts).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    total_row = counts.filter(F.col("grouping") == "total").select("post_count").first()
    total = 0 if total_row is None else total_row[0]
    if total == 0:
        return counts
    by = {g: counts.filter(F.col("grouping") == g).select(F.col("key").alias(g), "post_count")
          for g in ("month", "lang", "sentiment")}
    print("Posts per month:")
    by["month"].orderBy("month").show(by["month"].count(), truncate=False)
    print("Posts per language (five largest):")
    by["lang"].orderBy(F.desc("post_count"), F.asc_nulls_last("lang")).show(5, truncate=False)
    print("Posts per sentiment:")
    by["sentiment"].orderBy("sentiment").show(20, truncate=False)
    print(f"Total posts: {total}")
    elapsed = time.monotonic() - started
    now = dt.datetime.now(dt.timezone.utc)
    append_run(log, spark.createDataFrame(
        [(run_id or f"batch-{uuid.uuid4().hex[:12]}", "batch_full", "batch", float(elapsed), int(total),
          accuracy, None, None, None, None, now)], RUN_METRICS))
    return counts


def reset_tables(spark: SparkSession, base_dir: str, cutoff: dt.datetime = RESET_CUTOFF,
                 out_dir: str | None = None) -> DataFrame:
    """Delete every post, summary and run-log row stamped after ``cutoff``.

    The three trimmed tables are one new version, committed together and read back from the commit;
    returns one row per remaining row.
    """
    out = out_dir or new_run_dir(spark, "reset")
    cut = F.lit(cutoff).cast("timestamp")

    def keep(df: DataFrame, stamp: str) -> DataFrame:
        return df.filter(F.col(stamp).isNull() | (F.col(stamp) <= cut))

    posts = keep(table(spark, base_dir, "post_store"), "processed_at")
    summaries = keep(table(spark, base_dir, "post_summaries"), "last_updated")
    runs = keep(table(spark, base_dir, "run_metrics"), "emitted_at")
    log = BatchLog(spark, out)
    log.write(0, {"post_store": posts, "post_summaries": summaries, "run_metrics": runs})
    p, s, r = (log.read_latest(name) for name in ("post_store", "post_summaries", "run_metrics"))
    return (p.select(F.lit("post_store").alias("table_name"), F.col("id").alias("row_key"),
                     F.col("processed_at").alias("stamp"))
            .unionByName(s.select(F.lit("post_summaries").alias("table_name"),
                                  F.concat(F.col("summary_kind"), F.lit(":"), F.col("summary_key")).alias("row_key"),
                                  F.col("last_updated").alias("stamp")))
            .unionByName(r.select(F.lit("run_metrics").alias("table_name"),
                                  F.concat(F.col("run_id"), F.lit(":"), F.col("batch_id")).alias("row_key"),
                                  F.col("emitted_at").alias("stamp"))))


# Authors who asked for their posts to be erased: user ids with usernames.
ERASED_AUTHORS = {"user_1": "pulse_wire", "user_5": "quietfox"}


def erase_authors_job(spark: SparkSession, base_dir: str, authors: dict[str, str] = ERASED_AUTHORS,
                      now: dt.datetime = STORE_NOW, out_dir: str | None = None) -> DataFrame:
    """Erase everything that ``authors`` posted, on their request.

    The post table, its earlier snapshot, its change events, the raw topic and the CSV records are written
    without the erased rows, together with fresh summaries, in one commit; returns one row per erased row.
    The new version stands in a folder of its own (``out_dir``), which must hold no earlier one: once readers
    use it, delete the old tables and any quarantine of the raw topic, since both still hold the rows.
    """
    ensure_checkpoint_dir(spark)
    names = ("post_store", "post_store_prev", "post_changes", "post_messages", "csv_posts")
    log = BatchLog(spark, out_dir or new_run_dir(spark, "erasure"))
    if log.latest_tag() is not None:
        raise ValueError(f"{log.root} holds earlier versions, which would keep the erased rows")
    found = erase_authors(post_sources(*(table(spark, base_dir, name) for name in names), authors))
    tag = log.begin(0)
    kept = {name: log.write_table(tag, name, rows) for name, rows in found.kept.items()}
    log.write_table(tag, "post_summaries", refresh_summaries(kept["post_store"], now))
    log.commit(0, tag)
    return found.erased


# Reference SQL (DuckDB dialect) for the jobs above.
BATCH_REPORT_SQL = """
WITH l AS (
  SELECT month, lang,
         CASE WHEN list_has_any(string_split(lower(text), ' '), ['good', 'great', 'awesome'])
              THEN 'positive'
              WHEN list_has_any(string_split(lower(text), ' '), ['bad', 'awful', 'terrible'])
              THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM post_store)
SELECT 'month' AS grouping, month AS key, count(*) AS post_count FROM l GROUP BY month
UNION ALL SELECT 'lang', lang, count(*) FROM l GROUP BY lang
UNION ALL SELECT 'sentiment', sentiment, count(*) FROM l GROUP BY sentiment
UNION ALL SELECT 'total', NULL, count(*) FROM l HAVING count(*) > 0"""

RESET_TABLES_SQL = """
SELECT 'post_store' AS table_name, id AS row_key, processed_at AS stamp FROM post_store
WHERE processed_at IS NULL OR processed_at <= TIMESTAMPTZ '2004-10-03 00:00:00+00'
UNION ALL
SELECT 'post_summaries', summary_kind || ':' || summary_key, last_updated FROM post_summaries
WHERE last_updated IS NULL OR last_updated <= TIMESTAMPTZ '2004-10-03 00:00:00+00'
UNION ALL
SELECT 'run_metrics', run_id || ':' || batch_id, emitted_at FROM run_metrics
WHERE emitted_at IS NULL OR emitted_at <= TIMESTAMPTZ '2004-10-03 00:00:00+00'"""


# Decoded fields of messages come from the message jobs' SQL.
ERASE_AUTHORS_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
all_rows AS (
  SELECT 'post_store' AS table_name, id AS row_key, id AS post_id, user_id AS author, false AS mentions
  FROM post_store
  UNION ALL SELECT 'post_store_prev', id, id, user_id, false FROM post_store_prev
  UNION ALL SELECT 'post_changes', CAST(change_seq AS VARCHAR), id, user_id, false
  FROM post_changes WHERE op <> 'DELETE'
  UNION ALL SELECT 'post_messages', CAST(m.msg_offset AS VARCHAR), coalesce(d.id, m.msg_key), d.user_id,
                   d.corrupt AND (contains(m.value, '"user_1"') OR contains(m.value, '"user_5"'))
  FROM post_messages m JOIN decoded d ON d.msg_offset = m.msg_offset
  UNION ALL SELECT 'csv_posts', file_name || ':' || CAST(line_no AS VARCHAR), tweet_id,
                   CASE username WHEN 'pulse_wire' THEN 'user_1' WHEN 'quietfox' THEN 'user_5'
                                 ELSE 'other ' || username END, false FROM csv_posts),
own AS (SELECT * FROM all_rows WHERE coalesce(author IN ('user_1', 'user_5'), false) OR coalesce(mentions, false))
SELECT table_name, row_key FROM own
UNION SELECT table_name, row_key FROM all_rows
WHERE author IS NULL AND post_id IN (SELECT post_id FROM own WHERE post_id IS NOT NULL)"""
