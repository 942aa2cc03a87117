"""Change events on the post table: derive them from two snapshots, and fold them into a
table.

Folding is a per-id aggregation rather than a replay: for each id only the latest
INSERT-or-DELETE event decides presence, and the latest event of any kind after it carries
the payload. The per-id summary is associative (merging two summaries is another
aggregation), so a stream can fold micro-batches into it incrementally, and ``max_by`` is
partially aggregated, so a hot id is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.operators.upsert import size_bytes
from postlytics.session import ensure_checkpoint_dir

# Payload carried by change events and kept by the folded table.
PAYLOAD = ["text", "created_at", "month", "user_id", "username", "lang", "retweet_count",
           "like_count", "sentiment", "sentiment_score"]
OPS = ("INSERT", "UPDATE", "DELETE")


def change_feed(before: DataFrame, after: DataFrame, key: str = "id",
                emit: tuple[str, ...] = ("text", "retweet_count", "sentiment", "processed_at")
                ) -> DataFrame:
    """INSERT, UPDATE and DELETE events turning ``before`` into ``after`` (both keyed by
    ``key``). UPDATE when any column differs, null equal to null. Emitted values are the
    after values (null for DELETE).

    The snapshots are compared by 128-bit hashes of their rows; only changed ids then fetch their values, so
    no text of an unchanged row is shuffled.
    """
    cols = [c for c in after.columns if c != key]

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        # Hashes pass over nulls, so where these are counts, too.
        values = [*cols, *[F.col(c).isNull() for c in cols]]
        halves = [F.xxhash64(F.lit(seed), *values).alias(f"half{seed}") for seed in (1, 2)]
        return rows.select(key, F.struct(*halves).alias(name))
    old, new = F.col("old"), F.col("new")
    op = F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").when(old != new, "UPDATE")
    changed = (hashed(before, "old").join(hashed(after, "new"), key, "full_outer")
               .select(op.alias("op"), key).filter(F.col("op").isNotNull()))
    return changed.join(after.select(key, *emit), key, "left").select("op", key, *emit)


def summarize_changes(changes: DataFrame, payload: list[str] = PAYLOAD) -> DataFrame:
    """Per id: the latest deciding event (INSERT or DELETE), the latest event of any kind
    with its payload, and the latest INSERT's sequence number. Copies of an event (same
    ``change_seq``) collapse because they carry the same order value."""
    ev = changes.filter(F.col("op").isin(*OPS))
    decisive = F.col("op").isin("INSERT", "DELETE")
    return ev.groupBy("id").agg(
        F.max_by(F.struct(F.col("change_seq").alias("seq"), F.col("op")),
                 F.when(decisive, F.col("change_seq"))).alias("decided"),
        F.max_by(F.struct(F.col("change_seq").alias("seq"), F.col("op"), *payload),
                 F.col("change_seq")).alias("latest"),
        F.max(F.when(F.col("op") == "INSERT", F.col("change_seq"))).alias("inserted_seq"))


def merge_change_summaries(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Summary of the concatenated event streams of two summaries."""
    both = older.unionByName(newer)
    return both.groupBy("id").agg(
        F.max_by("decided", F.col("decided.seq")).alias("decided"),
        F.max_by("latest", F.col("latest.seq")).alias("latest"),
        F.max("inserted_seq").alias("inserted_seq"))


# Change summaries up to this many bytes are broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024


def _present_rows(joined: DataFrame, in_base: Column, payload: list[str]) -> DataFrame:
    decided = F.col("decided.op")
    present = (F.when(decided == "DELETE", F.lit(False))
               .when(decided == "INSERT", F.lit(True))
               .otherwise(in_base))
    # With a deciding INSERT the latest event is that INSERT or a later UPDATE; without one,
    # the latest UPDATE applies to a base row.
    from_event = (decided == "INSERT") | (
        decided.isNull() & (F.col("latest.op") == "UPDATE"))
    out = [F.col("id")]
    for c in payload:
        out.append(F.when(from_event, F.col(f"latest.{c}")).otherwise(F.col(c)).alias(c))
    inserted = F.when(decided == "INSERT", F.col("inserted_seq"))
    return joined.filter(present).select(*out, inserted.alias("inserted_seq"))


def apply_change_summary(base: DataFrame, summary: DataFrame,
                         payload: list[str] = PAYLOAD,
                         broadcast_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Rows present after the summarized events, with ``inserted_seq`` (the latest INSERT
    event of a present id, null when it was never inserted by an event).

    A summary measuring at most ``broadcast_bytes`` is broadcast, so the base table streams
    through hash joins without a shuffle; a larger one is joined with a shuffled full
    outer join.
    """
    b = base.select("id", *payload)
    if broadcast_bytes is not None:
        strings = [F.col("id"), *[F.col("latest")[f.name] for f in summary.schema["latest"].dataType
                                  if f.dataType.typeName() == "string"]]
        if size_bytes(summary, strings) <= broadcast_bytes:
            # One pass over the table for its own rows, and one over its ids to tell the new ones.
            rows = _present_rows(b.join(F.broadcast(summary), "id", "left"), F.lit(True), payload)
            known = b.select("id").join(F.broadcast(summary.select("id")), "id", "left_semi")
            fresh = summary.join(known, "id", "left_anti").select(
                "*", *[F.lit(None).alias(c) for c in payload])
            return rows.unionByName(_present_rows(fresh, F.lit(False), payload))
    j = b.withColumn("_in_base", F.lit(True)).join(summary, "id", "full_outer")
    return _present_rows(j, F.col("_in_base").isNotNull(), payload)


def apply_changes(base: DataFrame, changes: DataFrame,
                  payload: list[str] = PAYLOAD) -> DataFrame:
    """The table the change events lead to, applied in ``change_seq`` order: INSERT adds or
    replaces, UPDATE replaces a present id's payload (ignored when absent), DELETE removes."""
    ensure_checkpoint_dir(changes.sparkSession)
    summary = summarize_changes(changes, payload).checkpoint()
    return apply_change_summary(base, summary, payload).drop("inserted_seq")


FEED_COLUMNS = ["id", "text", "created_at", "user_id", "username", "lang", "retweet_count",
                "sentiment"]


def recent_feed_keyed(table_with_inserts: DataFrame, n: int = 20) -> DataFrame:
    """:func:`recent_feed` with the ``inserted_seq`` ranking key kept."""
    from pyspark.sql import Window
    order = [F.desc_nulls_last("inserted_seq"), F.desc_nulls_first("created_at"), F.asc("id")]
    top = table_with_inserts.select(*FEED_COLUMNS, "inserted_seq").orderBy(*order).limit(n)
    w = Window.partitionBy().orderBy(*order)  # over at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *FEED_COLUMNS,
                      "inserted_seq")


def recent_feed(table_with_inserts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently inserted rows: ids inserted by an event first, latest INSERT
    first; then the rest by created_at, newest and null first, then id."""
    return recent_feed_keyed(table_with_inserts, n).drop("inserted_seq")

def recent_feed_keyed_from_changes(base: DataFrame, summary: DataFrame, n: int = 20,
                                   payload: list[str] = PAYLOAD) -> DataFrame:
    """:func:`recent_feed_keyed` of the base table with the summarized changes applied,
    reading the base only when needed.

    Ids whose latest deciding event is an INSERT are present and rank above every other
    row, so when at least ``n`` of them exist the list comes from the change summary alone;
    otherwise the list is refilled from the base table.
    """
    inserted = (summary.filter(F.col("decided.op") == "INSERT")
                .select("id", *[F.col(f"latest.{c}").alias(c) for c in payload],
                        F.col("inserted_seq")))
    top = recent_feed_keyed(inserted, n).persist()
    if top.count() >= n:
        return top
    top.unpersist()
    return recent_feed_keyed(apply_change_summary(base, summary, payload), n)


def recent_feed_from_changes(base: DataFrame, summary: DataFrame, n: int = 20,
                             payload: list[str] = PAYLOAD) -> DataFrame:
    """:func:`recent_feed` of the base table with the summarized changes applied."""
    return recent_feed_keyed_from_changes(base, summary, n, payload).drop("inserted_seq")
