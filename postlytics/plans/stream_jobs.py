"""Streaming jobs run over the message tables.

Each reads its table as a file stream, runs the streaming job to the end of what is there
(or every 10 seconds when ``trigger`` says so), and returns the final committed output.
"""

from __future__ import annotations

from postlytics.operators.messages import decode_changes
from postlytics.operators.summaries import dashboard_panels, stored_tables
from postlytics.plans.batch_jobs import report_posts
from postlytics.plans.common import STORE_NOW, table
from postlytics.plans.message_reports import (
    DECODED_MESSAGES_SQL, QUARANTINE_MESSAGES_SQL, STREAM_DROP_REDELIVERIES_SQL,
    UPSERT_POSTS_SQL)
from postlytics.plans.post_reports import TAGS_SQL
from postlytics.plans.run_reports import RUN_LOG_SQL
from postlytics.schemas import POST_CHANGES, RUN_METRICS
from postlytics.session import apply_recommended_conf, new_run_dir
from postlytics.sources.messages import decode_enriched, read_message_stream
from postlytics.sources.tables import read_table, stream_path
from postlytics.sources.topics import Topics
from postlytics.streaming import jobs

DRAIN = {"availableNow": True}


def _stream(spark, base_dir, name, schema=None):
    apply_recommended_conf(spark)
    schema = schema or read_table(spark, base_dir, name).schema
    return read_message_stream(spark, stream_path(base_dir, name), schema)


def enrich_post_stream(spark, base_dir, trigger=DRAIN, root=None, topics=None):
    """Decoded, labelled messages (corrupt ones quarantined), as read back from the topic that the job
    publishes."""
    root = root or new_run_dir(spark, "enrich")
    topics = topics or Topics.folder(f"{root}/topics")
    jobs.enrich_post_stream(_stream(spark, base_dir, "post_messages"), topics, root, trigger)
    return decode_enriched(topics.read(spark, jobs.ENRICHED)).select(*jobs.ENRICHED_COLUMNS)


def fill_empty_store(spark, base_dir, trigger=DRAIN, root=None, topics=None):
    """First start of the whole system on empty tables, and every later start from where it stopped.

    Enriches the post topic, stores the posts from the enriched topic with their summaries, keeps the run log
    from the metrics topic, and then reports on all stored posts, which the same log records as a batch run.
    Returns the rows of all tables. ``topics`` says where enriched messages are published; by default in the
    job's folder.
    """
    root = root or new_run_dir(spark, "system")
    topics = topics or Topics.folder(f"{root}/topics")
    jobs.enrich_post_stream(_stream(spark, base_dir, "post_messages"), topics, f"{root}/enrich", trigger)
    _, store = jobs.store_post_stream(topics.read_stream(spark, jobs.ENRICHED), None, f"{root}/posts",
                                      STORE_NOW, trigger=trigger, enriched=True)
    _, runs = jobs.store_run_metrics_stream(_stream(spark, base_dir, "run_metrics", RUN_METRICS),
                                            f"{root}/runs", trigger)
    posts = store.posts()
    # The run is known by the version of the table, so a restart that finds nothing new logs no other run.
    report_posts(posts, runs, new_run_dir(spark, "batch-report"), f"batch-{store.log.latest_tag()}")
    return stored_tables(posts, store.view("summaries"), jobs.read_run_log(runs))


def stream_batch_counts(spark, base_dir, trigger=DRAIN, root=None):
    """Counts of each micro-batch of the message stream on its own, tagged by batch id."""
    root = root or new_run_dir(spark, "batch-counts")
    _, log = jobs.batch_counts_stream(_stream(spark, base_dir, "post_messages"), root, trigger,
                                      show=False)
    return log.read_all("batch_counts")


def stream_run_metrics(spark, base_dir, trigger=DRAIN, root=None):
    """Run-metrics messages of the enrichment stream, one per micro-batch."""
    root = root or new_run_dir(spark, "enrich-metrics")
    jobs.enrich_post_stream(_stream(spark, base_dir, "post_messages"), Topics.folder(f"{root}/topics"), root,
                            trigger, metrics_dir=f"{root}/run_metrics")
    return spark.read.parquet(f"{root}/run_metrics")


def stream_change_summaries(spark, base_dir, trigger=DRAIN, root=None):
    """Month, language and label counts kept current by the change-event stream."""
    root = root or new_run_dir(spark, "change-summaries")
    base = table(spark, base_dir, "post_store")
    _, live = jobs.live_posts_stream(_stream(spark, base_dir, "post_changes", POST_CHANGES), base, root,
                                     trigger=trigger)
    return live.summaries()


def quarantine_messages(spark, base_dir, trigger=DRAIN, root=None):
    """Messages that cannot be stored, with the reason."""
    root = root or new_run_dir(spark, "quarantine")
    _, log = jobs.quarantine_stream(_stream(spark, base_dir, "post_messages"), root, trigger)
    return log.read_all("quarantine")


def stream_drop_redeliveries(spark, base_dir, trigger=DRAIN, root=None):
    """Each message value once, at its lowest offset."""
    root = root or new_run_dir(spark, "dedup")
    _, log = jobs.drop_redeliveries_stream(_stream(spark, base_dir, "post_messages"), root,
                                           trigger)
    return jobs.read_kept(log)


def _store(spark, base_dir, views=(), trigger=DRAIN, root=None, now=STORE_NOW):
    root = root or new_run_dir(spark, "store")
    initial = table(spark, base_dir, "post_store")
    _, store = jobs.store_post_stream(_stream(spark, base_dir, "post_messages"), initial, root,
                                      now, views=views, trigger=trigger)
    return store


def store_post_stream(spark, base_dir, trigger=DRAIN, root=None):
    """The stored table after upserting the whole message stream."""
    return _store(spark, base_dir, (), trigger, root).posts()


def stream_post_changes(spark, base_dir, trigger=DRAIN, root=None, topics=None):
    """Every change that the message stream makes to the stored table, as published while it is stored."""
    root = root or new_run_dir(spark, "post-changes")
    topics = topics or Topics.folder(f"{root}/topics")
    jobs.store_post_stream(_stream(spark, base_dir, "post_messages"), table(spark, base_dir, "post_store"),
                           f"{root}/posts", STORE_NOW, trigger=trigger, changes_to=topics)
    return decode_changes(topics.read(spark, jobs.CHANGED))


def stream_summary_counts(spark, base_dir, trigger=DRAIN, root=None):
    """Month, language and label counts kept with the stored table."""
    return _store(spark, base_dir, (), trigger, root).view("summaries")


def stream_hourly_volume(spark, base_dir, trigger=DRAIN, root=None):
    return _store(spark, base_dir, ("hourly",), trigger, root).view("hourly")


def stream_hashtag_counts(spark, base_dir, trigger=DRAIN, root=None):
    return _store(spark, base_dir, ("hashtags",), trigger, root).view("hashtags")


def stream_user_activity(spark, base_dir, trigger=DRAIN, root=None):
    return _store(spark, base_dir, ("users",), trigger, root).view("users")


def store_run_metrics(spark, base_dir, trigger=DRAIN, root=None):
    """The run log built from the metrics stream."""
    root = root or new_run_dir(spark, "run-log")
    _, log = jobs.store_run_metrics_stream(_stream(spark, base_dir, "run_metrics", RUN_METRICS),
                                           root, trigger)
    return jobs.read_run_log(log)


def live_recent_feed(spark, base_dir, n: int = 20, trigger=DRAIN, root=None):
    """The recent-post list after the whole change stream."""
    root = root or new_run_dir(spark, "recent-feed")
    base = table(spark, base_dir, "post_store")
    _, live = jobs.live_posts_stream(_stream(spark, base_dir, "post_changes", POST_CHANGES), base, root, n,
                                     trigger)
    return live.feed()


def live_dashboard(spark, base_dir, n: int = 20, trigger=DRAIN, root=None):
    """All dashboard panels after the change and metrics streams; each stream commits its panels anew
    with every micro-batch."""
    root = root or new_run_dir(spark, "dashboard")
    base = table(spark, base_dir, "post_store")
    _, live = jobs.live_posts_stream(_stream(spark, base_dir, "post_changes", POST_CHANGES), base,
                                     f"{root}/posts", n, trigger)
    _, runs = jobs.store_run_metrics_stream(_stream(spark, base_dir, "run_metrics", RUN_METRICS),
                                            f"{root}/runs", trigger)
    return dashboard_panels(live.summaries(), jobs.read_run_log(runs), live.feed())


# Reference SQL (DuckDB dialect): the final state each streaming job reaches. The store
# job's final table equals the batch upsert of all accepted messages.
STORE_POST_STREAM_SQL = UPSERT_POSTS_SQL
QUARANTINE_STREAM_SQL = QUARANTINE_MESSAGES_SQL
DROP_REDELIVERIES_SQL = STREAM_DROP_REDELIVERIES_SQL
ENRICHED_MESSAGES_SQL = f"""
SELECT msg_offset, id, text, created_at, month, user_id, username, lang, retweet_count,
       CASE WHEN list_has_any(string_split(lower(text), ' '), ['good', 'great', 'awesome'])
            THEN 'positive'
            WHEN list_has_any(string_split(lower(text), ' '), ['bad', 'awful', 'terrible'])
            THEN 'negative' ELSE 'neutral' END AS sentiment,
       CASE WHEN list_has_any(string_split(lower(text), ' '), ['good', 'great', 'awesome'])
            THEN 1.0
            WHEN list_has_any(string_split(lower(text), ' '), ['bad', 'awful', 'terrible'])
            THEN -1.0 ELSE 0.0 END::DOUBLE AS sentiment_score
FROM ({DECODED_MESSAGES_SQL}) WHERE NOT corrupt"""
STREAM_SUMMARY_COUNTS_SQL = f"""
WITH t AS ({UPSERT_POSTS_SQL})
SELECT 'month' AS summary_kind, month AS summary_key, count(*) AS post_count,
       TIMESTAMPTZ '2024-08-01 00:00:00+00' AS last_updated FROM t GROUP BY month
UNION ALL SELECT 'lang', lang, count(*), TIMESTAMPTZ '2024-08-01 00:00:00+00' FROM t GROUP BY lang
UNION ALL SELECT 'sentiment', sentiment, count(*), TIMESTAMPTZ '2024-08-01 00:00:00+00'
FROM t GROUP BY sentiment"""
STREAM_HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS post_count
FROM ({UPSERT_POSTS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1"""
STREAM_HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count
FROM (SELECT unnest({TAGS_SQL}) AS hashtag FROM ({UPSERT_POSTS_SQL})) GROUP BY hashtag"""
STREAM_USER_ACTIVITY_SQL = f"""
SELECT username, count(*) AS tweet_count FROM ({UPSERT_POSTS_SQL}) GROUP BY username"""
RUN_LOG_TABLE_SQL = f"""
SELECT id, run_id, batch_id, execution_type, processing_time, records_processed,
       records_per_second, accuracy, cpu_percent, memory_used_mb, recorded_at
FROM ({RUN_LOG_SQL})"""
