"""The keyed post table kept by the store stream: whole versions, and updates between them.

A micro-batch writes one reduced update for each id it touches and commits; nothing else of the table is
rewritten. Every update knows the places in the topic of the messages it comes from, and a reader takes the
earliest first sighting and the latest content of each id. So the table does not depend on the order in which
messages arrive, nor on how they fall into micro-batches. Once ``compact_every`` micro-batches have gathered,
the next one also writes the table whole.

Counts are kept by differences: a new post adds one to its groups, an edited post moves between them.

Layout below the job folder (attempts and commits as in :class:`BatchLog`)::

    posts/tag=<attempt>/        the whole table, in some versions, sorted by id
    updates/tag=<attempt>/      reduced updates, with what counts need of the rows before and after
    summaries/tag=<attempt>/    month, language and label counts
    <view>/tag=<attempt>/       differences of a derived view; whole counts in whole versions
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import extract_hashtags
from postlytics.operators.upsert import KEPT_COLUMNS, merge_reduced, reduce_updates, with_places
from postlytics.schemas import POST_COLUMNS, POST_STORE
from postlytics.session import PUSHED_VALUES
from postlytics.streaming.commit import BatchLog

COMPACT_EVERY = 50
BEFORE_THE_STREAM = -1


def _summary_keys(rows: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(kind).alias("summary_kind"), F.col(kind).alias("summary_key"))
                      for kind in ("month", "lang", "sentiment")])
    return rows.select(F.inline(pairs), "n")


def _hours(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("created_at").isNotNull())
            .select(F.date_trunc("hour", "created_at").alias("hour"), "n"))


def _hashtags(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode("tags").alias("hashtag"), "n")


def _users(rows: DataFrame) -> DataFrame:
    return rows.select("username", "n")


# Per view: its keys with a signed count ``n``, and the name of its count column.
VIEWS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "summaries": (_summary_keys, "post_count"),
    "hourly": (_hours, "post_count"),
    "hashtags": (_hashtags, "count"),
    "users": (_users, "tweet_count"),
}


def _add_up(counts: DataFrame, value: str) -> DataFrame:
    """One row per key; keys whose counts cancel out are gone."""
    keys = [c for c in counts.columns if c != value]
    return (counts.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
            .filter(F.col(value) != 0))


def _counted(first: str, last: str, first_at: str, last_at: str, with_tags: bool) -> list[Column]:
    """What counts need of a post: ``fixed`` by its first message, and ``latest`` by its last one."""
    tags = extract_hashtags(f"{last}text") if with_tags else F.array().cast("array<string>")
    return [F.struct(*[F.col(f"{first}{c}").alias(c) for c in KEPT_COLUMNS],
                     F.col(first_at).alias("at")).alias("fixed"),
            F.struct(F.col(f"{last}sentiment").alias("sentiment"), tags.alias("tags"),
                     F.col(last_at).alias("at")).alias("latest")]


def write_by_id(rows: DataFrame, path: str) -> DataFrame:
    """Write rows sorted by id and with Bloom filters of the ids, so that looking up a few reads a few row
    groups."""
    (rows.repartitionByRange("id").sortWithinPartitions("id").write
     .option("parquet.bloom.filter.enabled#id", "true").parquet(path))
    return rows.sparkSession.read.parquet(path)


def rows_of_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a table written by :func:`write_by_id`. Few ids are named to the Parquet reader, which skips the
    row groups without them."""
    few = ids.limit(PUSHED_VALUES + 1).collect()
    if len(few) <= PUSHED_VALUES:
        table = table.filter(F.col("id").isin([row["id"] for row in few]))
    return table.join(ids, "id", "left_semi")


class StoredPosts:
    """Read and advance the post table of one store job."""

    def __init__(self, log: BatchLog, compact_every: int = COMPACT_EVERY):
        self.log, self.spark, self.compact_every = log, log.spark, compact_every

    def _read(self, table: str, tags: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[self.log.path(table, tag) for tag in tags])

    def _merged(self, tags: list[str]) -> DataFrame:
        whole = self._read("posts", tags[:1])
        if not tags[1:]:
            return whole
        updates = self._read("updates", tags[1:]).groupBy("id").agg(
            F.min_by("first", "first.at").alias("first"), F.max_by("last", "last.at").alias("last"),
            F.max("processed_at").alias("touched_at"))
        return merge_reduced(whole, updates, F.col("touched_at"))

    def posts(self) -> DataFrame:
        """The current table."""
        return self._merged(self.log.tags_from_whole()).select(*POST_COLUMNS)

    def view(self, name: str) -> DataFrame:
        """Current counts of a view that the job keeps."""
        if name == "summaries":
            return self.log.read_latest(name)
        return _add_up(self._read(name, self.log.tags_from_whole()), VIEWS[name][1])

    def create(self, initial: DataFrame | None, now: dt.datetime, views: tuple[str, ...] = (),
               extra: dict[str, DataFrame] | None = None) -> None:
        """Commit the tables as they are before the first micro-batch, unless the job has some already.
        Without ``initial`` they are empty. ``extra`` tables are committed with them."""
        if self.log.latest_tag() is not None:
            return
        tag = self.log.begin(BEFORE_THE_STREAM)
        posts = write_by_id(with_places(
            self.spark.createDataFrame([], POST_STORE) if initial is None else initial), self.log.path("posts", tag))
        rows = posts.select(F.struct(*_counted("", "", "first_at", "last_at", "hashtags" in views))
                            .alias("current"), F.lit(1).alias("n"))
        self._write_counts(tag, rows, now, views, whole=True)
        for name, table in (extra or {}).items():
            self.log.write_table(tag, name, table)
        self.log.commit(BEFORE_THE_STREAM, tag)

    def _write_counts(self, tag: str, rows: DataFrame, now: dt.datetime, views: tuple[str, ...],
                      whole: bool) -> None:
        """Add signed ``rows`` to the counts. A view starts anew from ``rows`` where nothing is committed."""
        flat = rows.select("current.fixed.*", "current.latest.sentiment", "current.latest.tags", "n")
        first = self.log.latest_tag() is None
        for name in ("summaries", *views):
            keys, value = VIEWS[name]
            counts = keys(flat).withColumnRenamed("n", value)
            if not first and (whole or name == "summaries"):
                counts = counts.unionByName(self.view(name).select(*counts.columns))
            counts = _add_up(counts, value)
            if name == "summaries":
                counts = counts.withColumn("last_updated", F.lit(now).cast("timestamp"))
            self.log.write_table(tag, name, counts)

    def _rows_before(self, updates: DataFrame, tags: list[str], with_tags: bool) -> DataFrame:
        """``replaced``: what counts need of the stored rows of updated ids."""
        stored = rows_of_ids(self._read("posts", tags[:1]), updates.select("id")).select(
            "id", *_counted("", "", "first_at", "last_at", with_tags))
        if tags[1:]:
            stored = stored.unionByName(self._read("updates", tags[1:]).join(updates.select("id"), "id").select(
                "id", *_counted("first.", "last.", "first.at", "last.at", with_tags)))
        return stored.groupBy("id").agg(F.struct(
            F.min_by("fixed", "fixed.at").alias("fixed"),
            F.max_by("latest", "latest.at").alias("latest")).alias("replaced"))

    def advance(self, batch_id: int, updates: DataFrame, now: dt.datetime, order_col: str = "msg_offset",
                views: tuple[str, ...] = (), extra: dict[str, DataFrame] | None = None,
                derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Apply one micro-batch of flat updates and commit its rows, counts and ``extra`` tables
        together, and tables ``derived`` from the rows written for touched ids."""
        log, tag = self.log, self.log.begin(batch_id)
        tags, with_tags = log.tags_from_whole(), "hashtags" in views
        # Written before they are joined, so that the planner knows their size.
        reduced = log.write_table(tag, "reduced", reduce_updates(updates, order_col))
        fixed, latest = _counted("first.", "last.", "first.at", "last.at", with_tags)
        before, after = F.col("replaced"), F.struct(fixed, latest)
        written = log.write_table(tag, "updates", (
            reduced.join(self._rows_before(reduced, tags, with_tags), "id", "left")
            .withColumns({"update": after, "processed_at": F.lit(now).cast("timestamp")})
            .withColumn("current", F.struct(
                F.when(before["fixed"]["at"] <= F.col("update.fixed.at"), before["fixed"])
                .otherwise(F.col("update.fixed")).alias("fixed"),
                F.when(before["latest"]["at"] > F.col("update.latest.at"), before["latest"])
                .otherwise(F.col("update.latest")).alias("latest"))).drop("update")))
        compact = len(tags) > self.compact_every
        if compact:
            write_by_id(self._merged([*tags, tag]), log.path("posts", tag))
        self._write_counts(tag, written.select("current", F.lit(1).alias("n")).unionByName(
            written.filter(before.isNotNull()).select(before.alias("current"), F.lit(-1).alias("n"))),
            now, views, compact)
        for name, table in ((extra or {}) | {k: f(written) for k, f in (derived or {}).items()}).items():
            log.write_table(tag, name, table)
        log.commit(batch_id, tag, whole=compact)
