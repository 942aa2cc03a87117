"""The live list of recent posts and the live counts, advanced by the posts that change.

Spark's streaming state folds the change events of each post into one summary (see
:func:`postlytics.operators.changes.summarize_changes`), and a micro-batch receives the summaries of the posts
that it touches. Their effect on the counts is the difference between these posts before and after, so no
micro-batch counts the table anew. The list is advanced from the list before; it is derived from all summaries
and the post table only where posts from below may move up, as after deletes.

Layout below the job folder (attempts and commits as in :class:`BatchLog`)::

    base/tag=<attempt>/         what counts need of the post table, sorted by id; in the first version
    folded/tag=<attempt>/       the summaries of all changed posts, in some versions
    changes/tag=<attempt>/      the summaries of touched posts
    summaries/tag=<attempt>/    month, language and label counts
    feed/tag=<attempt>/         the list, with its ranking key
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators import changes as ch
from postlytics.operators.summaries import SUMMARY_KINDS, summary_counts
from postlytics.schemas import POST_CHANGES
from postlytics.streaming.commit import BatchLog
from postlytics.streaming.store import BEFORE_THE_STREAM, COMPACT_EVERY, rows_of_ids, write_by_id

KEYS = list(SUMMARY_KINDS)


class LivePosts:
    """The list of the ``n`` most recently inserted posts of ``base``, and counts of all its posts."""

    def __init__(self, log: BatchLog, base: DataFrame, n: int, compact_every: int = COMPACT_EVERY):
        self.log, self.spark, self.base, self.n = log, log.spark, base, n
        self.compact_every = compact_every

    def feed(self) -> DataFrame:
        return self.log.read_latest("feed").drop("inserted_seq")

    def summaries(self) -> DataFrame:
        return self.log.read_latest("summaries")

    def create(self) -> None:
        """Commit list and counts as they are before the first change, unless the job has some already."""
        log = self.log
        if log.latest_tag() is not None:
            return
        tag = log.begin(BEFORE_THE_STREAM)
        write_by_id(self.base.select("id", *KEYS), log.path("base", tag))
        nothing = ch.summarize_changes(self.spark.createDataFrame([], POST_CHANGES))
        log.write_table(tag, "folded", nothing.withColumn("version", F.lit(BEFORE_THE_STREAM).cast("bigint")))
        log.write_table(tag, "summaries", summary_counts(self.base))
        log.write_table(tag, "feed", ch.recent_feed_keyed(
            self.base.withColumn("inserted_seq", F.lit(None).cast("bigint")), self.n))
        log.commit(BEFORE_THE_STREAM, tag)

    def _folded(self, tags: list[str]) -> DataFrame:
        """The latest summary of every post that has changed."""
        rows = self.spark.read.parquet(self.log.path("folded", tags[0]),
                                       *[self.log.path("changes", tag) for tag in tags[1:]])
        columns = [c for c in rows.columns if c != "id"]
        return rows.groupBy("id").agg(F.max_by(F.struct(*columns), "version").alias("row")).select("id", "row.*")

    def advance(self, batch_id: int, touched: DataFrame) -> None:
        """Apply one micro-batch of summaries and commit its list and counts together."""
        log, tag, tags = self.log, self.log.begin(batch_id), self.log.tags_from_whole()
        touched = log.write_table(tag, "changes", touched.withColumn("version", F.lit(batch_id).cast("bigint")))
        ids = touched.select("id")
        stored = rows_of_ids(log.read_all("base"), ids)
        before = ch.apply_change_summary(stored, self._folded(tags).join(ids, "id", "left_semi"), KEYS)
        after = ch.apply_change_summary(stored, touched, KEYS)
        counts = (self.summaries().unionByName(summary_counts(after))
                  .unionByName(summary_counts(before).withColumn("post_count", -F.col("post_count")))
                  .groupBy("summary_kind", "summary_key").agg(F.sum("post_count").alias("post_count")))
        log.write_table(tag, "summaries", counts.filter("post_count <> 0"))
        log.write_table(tag, "feed", self._next_feed(touched, [*tags, tag]))
        compact = len(tags) > self.compact_every
        if compact:
            log.write_table(tag, "folded", self._folded([*tags, tag]))
        log.commit(batch_id, tag, whole=compact)

    def _next_feed(self, touched: DataFrame, tags: list[str]) -> DataFrame:
        previous = self.log.read_latest("feed").drop("rank")
        fresh = touched.filter(F.col("decided.op") == "INSERT").select(
            "id", *[F.col(f"latest.{c}") for c in ch.FEED_COLUMNS if c != "id"], "inserted_seq")
        kept = previous.join(touched.select("id"), "id", "left_anti")
        listed = ch.recent_feed_keyed(kept.unionByName(fresh), self.n).persist()
        old, new = ([row[0] for row in rows.select("inserted_seq").collect()] for rows in (previous, listed))
        # Posts outside the old list rank below all of it, so they stay out of a full list that ends no lower.
        if len(old) == len(new) == self.n and None not in old + new and min(new) >= min(old):
            return listed
        listed.unpersist()
        return ch.recent_feed_keyed_from_changes(self.base, self._folded(tags), self.n)
