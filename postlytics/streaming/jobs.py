"""The streaming jobs.

Every job takes a streaming DataFrame of source rows, a job folder and a trigger, and does
its per-micro-batch work in ``foreachBatch`` through :class:`BatchLog`, so a restart from
the checkpoint neither loses nor repeats a micro-batch. ``trigger`` defaults to every 10
seconds; pass ``{"availableNow": True}`` to drain the source and stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import sentiment_label, sentiment_score
from postlytics.operators import changes as ch
from postlytics.operators import messages as msg
from postlytics.operators.runs import LOG_COLUMNS, LOG_ORDER, run_log_rows
from postlytics.operators.sequence import assign_sequence
from postlytics.schemas import REJECTED_MESSAGE_JSON, RUN_METRICS
from postlytics.sources.messages import decode_enriched
from postlytics.sources.topics import Topics
from postlytics.streaming.commit import EVERY_TEN_SECONDS, BatchLog, run_stream
from postlytics.streaming.feed import LivePosts
from postlytics.streaming.progress import MetricsPublisher
from postlytics.streaming.store import COMPACT_EVERY, StoredPosts


def _checkpoint(root: str) -> str:
    return f"{root.rstrip('/')}/_checkpoint"


# -- stateless: enrich and quarantine ---------------------------------------------------

ENRICHED, QUARANTINED, CHANGED = "enriched_posts", "quarantined_posts", "changed_posts"


def label_decoded(decoded: DataFrame) -> DataFrame:
    """Labelled post rows of the decoded messages that are not corrupt."""
    return (decoded.filter(~F.col("corrupt")).withColumn("sentiment", sentiment_label("text"))
            .withColumn("sentiment_score", sentiment_score("sentiment")).select(*ENRICHED_COLUMNS))


ENRICHED_COLUMNS = ["msg_offset", "id", "text", "created_at", "month", "user_id", "username", "lang",
                    "retweet_count", "sentiment", "sentiment_score"]


def enrich_messages(messages: DataFrame) -> DataFrame:
    """Decoded, labelled post rows for every message that is a JSON object."""
    return label_decoded(msg.decode_messages(messages))


def published_messages(messages: DataFrame) -> DataFrame:
    """What the enrichment publishes for each raw message: the labelled post, or why there is none."""
    label = sentiment_label("text")
    post = F.to_json(F.struct(
        "msg_offset", "id", "text", "created_at", "month",
        F.struct(F.col("user_id").alias("id"), "username").alias("user"), "lang", *msg.COUNTERS, "hashtags",
        label.alias("sentiment"), sentiment_score(label).alias("sentiment_score")))
    rejected = F.to_json(F.struct("msg_offset", F.lit("corrupt").alias("reason"), "value"))
    corrupt = F.col("corrupt")
    return msg.decode_messages(messages, keep=("msg_offset", "value")).select(
        F.when(corrupt, QUARANTINED).otherwise(ENRICHED).alias("topic"), F.col("id").alias("key"),
        F.when(corrupt, rejected).otherwise(post).alias("value"))


def enrich_post_stream(messages: DataFrame, topics: Topics, root: str, trigger: dict | None = None,
                       wait: bool = True, metrics_dir: str | None = None):
    """Decode, label and publish every message to the topic ``ENRICHED``; corrupt ones go to ``QUARANTINED``.

    One query does all this, so each message is decoded once. With ``metrics_dir``, a run-metrics message is
    appended there for each micro-batch. The job folder ``root`` holds its checkpoint.
    """
    spark, checkpoint = messages.sparkSession, _checkpoint(root)
    topics.create(spark)
    metrics = MetricsPublisher(spark, metrics_dir, checkpoint) if metrics_dir else None
    query = topics.write_stream(published_messages(messages), checkpoint, trigger or EVERY_TEN_SECONDS,
                                metrics and metrics.name)
    if wait:
        query.awaitTermination()
        if metrics:
            metrics.wait()
    return query


def quarantine_stream(messages: DataFrame, root: str, trigger: dict | None = None,
                      wait: bool = True):
    """Route messages that cannot be stored to the quarantine with their reason."""
    log = BatchLog(messages.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(batch_id):
            log.write(batch_id, {"quarantine": msg.quarantine_messages(batch)})

    return run_stream(messages, handle, _checkpoint(root), trigger, wait), log


# -- counts of each micro-batch alone ----------------------------------------------------

def batch_counts_stream(messages: DataFrame, root: str, trigger: dict | None = None,
                        wait: bool = True, show: bool = True):
    """Counts by month, language, label and in total of each micro-batch's decodable
    messages on their own (not cumulative), tagged with the batch id; printed per batch."""
    from postlytics.plans.batch_jobs import report_counts
    log = BatchLog(messages.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        enriched = enrich_messages(batch)
        tag = log.begin(batch_id)
        counts = log.write_table(tag, "batch_counts",
                                 report_counts(enriched).withColumn("batch_id",
                                                                    F.lit(int(batch_id))))
        if show:
            for grouping, n in (("month", None), ("lang", 5), ("sentiment", None)):
                shown = counts.filter(F.col("grouping") == grouping)
                shown.orderBy(F.desc("post_count"), "key").show(n or shown.count(), truncate=False)
        log.commit(batch_id, tag)

    return run_stream(messages, handle, _checkpoint(root), trigger, wait), log


# -- exact redelivery filter ------------------------------------------------------------

def drop_redeliveries_stream(messages: DataFrame, root: str, trigger: dict | None = None,
                             wait: bool = True):
    """Pass each message value once over the whole stream, keeping its lowest offset.

    Values are keyed by their SHA-256. The streaming state holds the lowest offset of each key, about 40 bytes
    for a distinct message. A micro-batch passes on the message at this offset where it has it; should an
    earlier copy arrive later, it passes too, and :func:`read_kept` shows it in place of the other. Null values
    are all kept.
    """
    log = BatchLog(messages.sparkSession, root)
    rows = (messages.select("msg_offset", "msg_key", "value")
            .withColumn("k", F.sha2(F.col("value"), 256)))
    lowest = (rows.filter(F.col("k").isNotNull()).groupBy("k").agg(F.min("msg_offset").alias("msg_offset"))
              .withColumn("is_lowest", F.lit(True)))
    tagged = rows.withColumn("is_lowest", F.lit(False)).unionByName(lowest, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        batch = batch.persist()
        raw = batch.filter("not is_lowest").drop("is_lowest")
        passed = raw.join(batch.filter("is_lowest").select("msg_offset"), "msg_offset", "left_semi")
        log.write(batch_id, {"kept": passed.unionByName(raw.filter("value is null"))})
        batch.unpersist()

    return run_stream(tagged, handle, _checkpoint(root), trigger, wait, "update"), log


def read_kept(log: BatchLog) -> DataFrame:
    """The messages that passed the redelivery filter."""
    kept = log.read_all("kept")
    # Only keys of which an earlier copy arrived later have several rows.
    several = (kept.filter(F.col("k").isNotNull()).groupBy("k")
               .agg(F.min("msg_offset").alias("lowest"), F.count("*").alias("n")).filter("n > 1"))
    return (kept.join(several, "k", "left").filter("lowest is null or msg_offset = lowest")
            .select("msg_offset", "msg_key", "value"))


# -- keyed post table -------------------------------------------------------------------

def store_post_stream(messages: DataFrame, initial_posts: DataFrame | None, root: str,
                      now: dt.datetime, views: tuple[str, ...] = (),
                      compact_every: int = COMPACT_EVERY, trigger: dict | None = None,
                      wait: bool = True, enriched: bool = False, changes_to: Topics | None = None):
    """Upsert every accepted message into the keyed post table.

    Per micro-batch: accepted messages are flattened, reduced per id and merged with the stored rows of their
    ids by their offsets, so the order of arrival does not matter; the updates, the three summaries, the chosen
    derived ``views`` ('hourly', 'hashtags', 'users') and the quarantined messages are committed together (see
    :mod:`postlytics.streaming.store`). ``initial_posts`` is the table before the first micro-batch; without it
    the job creates an empty one. ``messages`` are raw ones, or with ``enriched`` those that the enrichment
    publishes. With ``changes_to``, every change of the table is published to the topic ``CHANGED``, after the
    post is stored; a micro-batch that is run again after a stop publishes its events again, with the same
    numbers. Returns the query and the :class:`StoredPosts` to read the results from.
    """
    spark = messages.sparkSession
    log = BatchLog(spark, root)
    store = StoredPosts(log, compact_every)
    store.create(initial_posts, now, views, {"quarantine": spark.createDataFrame([], REJECTED_MESSAGE_JSON)})
    if changes_to:
        changes_to.create(spark)

    def advance(batch: DataFrame, batch_id: int) -> None:
        decoded = (decode_enriched(batch).withColumn("corrupt", F.lit(False)) if enriched
                   else msg.decode_messages(batch, keep=("msg_offset", "value")))
        # Not cached: a task would hold all messages of its file decoded and uncompressed, many times the file's
        # size. Decoding them again for each table takes some more time instead.
        decoded = msg.reject_reason(decoded)
        updates = msg.flatten_messages(decoded.filter("reason is null"), now)
        store.advance(batch_id, updates, now, "msg_offset", views, extra={
            "quarantine": decoded.filter("reason is not null").select(*REJECTED_MESSAGE_JSON.names)},
            derived={"events": lambda touched: msg.change_events(updates, touched)} if changes_to else None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(batch_id):
            advance(batch, batch_id)
        if changes_to:
            events = msg.encode_changes(log.read_version(batch_id, "events"))
            changes_to.write(events.withColumn("topic", F.lit(CHANGED)))

    return run_stream(messages, handle, _checkpoint(root), trigger, wait), store


# -- run log ----------------------------------------------------------------------------

def store_run_metrics_stream(metrics: DataFrame, root: str, trigger: dict | None = None,
                             wait: bool = True):
    """Append each metrics message to the run log once; :func:`read_run_log` numbers them.

    Redeliveries (same run_id and batch_id) are dropped within the micro-batch and against
    the committed log. This job keeps its own checkpoint apart from the post stream.
    """
    log = create_run_log(metrics.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(batch_id):
            log.write(batch_id, {"run_log": _new_runs(log, batch)})

    return run_stream(metrics, handle, _checkpoint(root), trigger, wait), log


def create_run_log(spark: SparkSession, root: str) -> BatchLog:
    """The run log in folder ``root``, empty if there was none. Streams and batch runs share it."""
    log = BatchLog(spark, root)
    if log.read_all("run_log") is None:
        log.append({"run_log": run_log_rows(spark.createDataFrame([], RUN_METRICS))})
    return log


def _new_runs(log: BatchLog, metrics: DataFrame) -> DataFrame:
    """Log rows of the metrics messages that the log lacks."""
    rows, key = run_log_rows(metrics.dropDuplicates(["run_id", "batch_id"])), ["run_id", "batch_id"]
    return rows.join(log.read_all("run_log").select(*key), key, "left_anti")


def append_run(log: BatchLog, metrics: DataFrame) -> None:
    """Log batch runs; a run that the log has already is not repeated."""
    log.append({"run_log": _new_runs(log, metrics)})


def read_run_log(log: BatchLog) -> DataFrame:
    """The stored run log with serial ids in the order the runs were emitted, in whatever order their
    messages arrived."""
    return assign_sequence(log.read_all("run_log"), LOG_ORDER, "id", start=1).select(*LOG_COLUMNS)


# -- live list of recent posts ----------------------------------------------------------

def live_posts_stream(changes: DataFrame, base: DataFrame, root: str, n: int = 20,
                      trigger: dict | None = None, wait: bool = True, compact_every: int = COMPACT_EVERY):
    """Keep the ``n`` most recently inserted posts and the month, language and label counts current while
    change events on the table ``base`` stream in. Returns the query and the :class:`LivePosts` to read from.
    """
    log = BatchLog(changes.sparkSession, root)
    live = LivePosts(log, base, n, compact_every)
    live.create()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(batch_id):
            live.advance(batch_id, batch)

    return run_stream(ch.summarize_changes(changes), handle, _checkpoint(root), trigger, wait, "update"), live
