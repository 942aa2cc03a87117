"""Raw post messages: decoding, validation, quarantine reasons and flat storage rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.json import decode_post_json, is_json_object, string_array
from postlytics.functions.text import sentiment_label, sentiment_score
from postlytics.functions.times import month_of, parse_post_time
from postlytics.schemas import CHANGE_JSON

DECODED_FIELDS = ["id", "text", "created_at", "month", "user_id", "username",
                  "followers_count", "friends_count", "verified", "lang",
                  "retweet_count", "reply_count", "like_count", "quote_count", "hashtags"]
COUNTERS = ["retweet_count", "reply_count", "like_count", "quote_count"]
REJECT_REASONS = ("corrupt", "missing_id", "missing_text", "missing_user")


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One row per message: the kept columns, ``corrupt`` and the typed post fields.

    ``corrupt`` is true when the value is null or not exactly one JSON object; then every
    field is null. '{}' decodes to all nulls without being corrupt.
    """
    # Parse once into a column, then project fields from it: Spark keeps the two
    # projections apart rather than repeating the parse for every field.
    parsed = messages.select(*[F.col(c) for c in keep], is_json_object("value").alias("_ok"),
                             decode_post_json("value").alias("_post"))
    ok, post = F.col("_ok"), F.col("_post")
    fields = {
        "id": post["id"], "text": post["text"], "created_at": post["created_at"],
        "month": post["month"], "user_id": post["user"]["id"],
        "username": post["user"]["username"],
        "followers_count": post["user"]["followers_count"],
        "friends_count": post["user"]["friends_count"],
        "verified": post["user"]["verified"], "lang": post["lang"],
        "retweet_count": post["retweet_count"], "reply_count": post["reply_count"],
        "like_count": post["like_count"], "quote_count": post["quote_count"],
        "hashtags": string_array(post["hashtags"]),
    }
    return parsed.select(
        *[F.col(c) for c in keep], (~ok).alias("corrupt"),
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()])


def reject_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the first of corrupt, missing_id, missing_text, missing_user; null
    when the message can be stored."""
    reason = (F.when(F.col("corrupt"), F.lit("corrupt"))
              .when(F.col("id").isNull(), F.lit("missing_id"))
              .when(F.col("text").isNull(), F.lit("missing_text"))
              .when(F.col("user_id").isNull(), F.lit("missing_user")))
    return decoded.withColumn("reason", reason)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with ``msg_offset``, ``reason`` and the value verbatim."""
    decoded = reject_reason(decode_messages(messages, keep=("msg_offset", "value")))
    return decoded.filter(F.col("reason").isNotNull()).select("msg_offset", "reason", "value")


def accepted_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Decoded messages that can be stored (not corrupt; id, text and user id present)."""
    decoded = reject_reason(decode_messages(messages, keep=keep))
    return decoded.filter(F.col("reason").isNull()).drop("reason", "corrupt")


def flatten_messages(accepted: DataFrame, now: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat storage columns with defaults from accepted decoded messages, and the ``keep`` columns.

    lang defaults to 'und', counters to 0 and hashtags to an empty array. created_at is the
    parsed text, else ``now`` with ``time_fallback`` true. month is the message's own month
    when present, else the month of created_at.
    """
    parsed = parse_post_time("created_at")
    created = F.coalesce(parsed, F.lit(now).cast("timestamp"))
    return accepted.select(
        "msg_offset", "id", "text",
        created.alias("created_at"),
        parsed.isNull().alias("time_fallback"),
        F.coalesce(F.col("month"), month_of(created)).alias("month"),
        "user_id", "username",
        F.coalesce(F.col("lang"), F.lit("und")).alias("lang"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in COUNTERS],
        F.coalesce(F.col("hashtags"), F.array().cast("array<string>")).alias("hashtags"), *keep)


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Messages counted by outcome ('accepted' or a reject reason) with their share."""
    decoded = reject_reason(decode_messages(messages, keep=()))
    counts = (decoded.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("messages")))
    # At most five outcome rows, so the window over all of them is tiny.
    total = F.sum("messages").over(Window.partitionBy())
    return counts.select("outcome", "messages", (F.col("messages") / total).alias("share"))


def edited_posts(accepted: DataFrame) -> DataFrame:
    """Post ids whose text took at least two distinct values across accepted messages.

    Texts are compared by SHA-256, which keeps long texts out of the distinct-count state.
    """
    return (accepted.groupBy("id")
            .agg(F.count_distinct(F.sha2(F.col("text"), 256)).alias("versions"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset"))
            .filter(F.col("versions") >= 2))


def edit_churn_by_month(messages: DataFrame, posts: DataFrame, now: dt.datetime) -> DataFrame:
    """Per creation month, the stored posts that accepted messages edited and the number of edits.

    Messages with the same value are one edit. The first message of a post that the table lacks creates
    it and is none.
    """
    hashed = messages.withColumn("version", F.sha2("value", 256))
    sent = flatten_messages(accepted_messages(hashed, ("msg_offset", "version")), now, ("version",))
    # Copies collapse first, so a post with very many deliveries costs one row for each version.
    versions = sent.groupBy("id", "version").agg(
        F.min(F.struct("msg_offset", "month")).alias("first"))
    per_post = versions.groupBy("id").agg(F.count("*").alias("versions"), F.min("first").alias("first"))
    stored = posts.select("id", F.struct("month").alias("stored"))
    new = F.col("stored").isNull()
    return (per_post.join(stored, "id", "left")
            .select(F.when(new, F.col("first.month")).otherwise(F.col("stored.month")).alias("month"),
                    (F.col("versions") - new.cast("int")).alias("edits"))
            .filter("edits > 0").groupBy("month")
            .agg(F.count("*").alias("edited_posts"), F.sum("edits").alias("edits")))


def post_history(messages: DataFrame, posts: DataFrame, now: dt.datetime) -> DataFrame:
    """Every version of every post's text and counters, with the broker times between which it held.

    A stored row is the first version of its post, with no start. An accepted message opens a version
    when any of these values differs from the version before.
    """
    content = ["text", *COUNTERS]
    sent = flatten_messages(accepted_messages(messages, ("msg_offset", "broker_ts")), now, ("broker_ts",))
    states = (posts.select("id", F.lit(-1).cast("bigint").alias("msg_offset"),
                           F.lit(None).cast("timestamp").alias("valid_from"), *content)
              .unionByName(sent.select("id", "msg_offset", F.col("broker_ts").alias("valid_from"),
                                       *content)))
    in_order = Window.partitionBy("id").orderBy("msg_offset")
    values = F.struct(*content)
    opened = (states.withColumn("opens", ~values.eqNullSafe(F.lag(values).over(in_order)))
              .filter("opens"))
    return opened.select("id", F.row_number().over(in_order).cast("int").alias("version"), "valid_from",
                         F.lead("valid_from").over(in_order).alias("valid_to"), *content)


def late_arrivals_by_month(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per creation month: messages, how many arrived more than the threshold after their
    creation time, and the longest delay in whole seconds."""
    decoded = decode_messages(messages, keep=("broker_ts",))
    rows = (decoded.filter(~F.col("corrupt"))
            .withColumn("_created", parse_post_time("created_at"))
            .filter(F.col("_created").isNotNull()))
    delay = F.unix_seconds(F.col("broker_ts")) - F.unix_seconds(F.col("_created"))
    return (rows.groupBy(month_of("_created").alias("month"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(delay > late_after_seconds, 1)).alias("late_messages"),
                 F.max(delay).alias("max_delay_seconds")))


def change_events(updates: DataFrame, touched: DataFrame) -> DataFrame:
    """One change event for each flat update of a micro-batch, numbered by its offset.

    ``touched`` holds, for each updated id, ``first`` and the counted columns ``current`` and ``replaced`` (null
    for a new post) as the post store writes them. The first message of a new post inserts it, all others update
    it. The event shows the post as its message leaves it.
    """
    posts = touched.select("id", F.col("current.fixed").alias("kept"), F.when(
        F.col("replaced").isNull(), F.col("first.at")).alias("inserted_at"))
    label = sentiment_label("text")
    return updates.select("id", "msg_offset", "text", "retweet_count", "like_count").join(posts, "id").select(
        F.col("msg_offset").alias("change_seq"),
        F.when(F.col("msg_offset") == F.col("inserted_at"), "INSERT").otherwise("UPDATE").alias("op"),
        "id", "text", *[F.col(f"kept.{c}") for c in ("created_at", "month", "user_id", "username", "lang")],
        "retweet_count", "like_count", label.alias("sentiment"),
        sentiment_score(label).alias("sentiment_score"))


# Keeps every digit of a time.
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode_changes(events: DataFrame) -> DataFrame:
    """Change events as JSON messages keyed by post id."""
    return events.select(F.col("id").alias("key"), F.to_json(F.struct("*"), _EXACT_TIMES).alias("value"))


def decode_changes(messages: DataFrame) -> DataFrame:
    """Events of :func:`encode_changes`, each once however often it was delivered."""
    event = F.from_json("value", CHANGE_JSON, _EXACT_TIMES)
    return messages.select(F.inline(F.array(event))).dropDuplicates(["change_seq"])
