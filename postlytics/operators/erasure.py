"""Everything that given authors posted, found in all tables that hold posts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.operators.messages import decode_messages


class Source(NamedTuple):
    """A table with posts: what names a row, its author and its post, and which rows are exempt."""
    rows: DataFrame
    columns: list[str]
    row_key: Column
    post_id: Column
    author: Column
    authors: list[str]
    # Rows that name an author in some other way than by ``author``.
    mentions: Column | None = None
    exempt: Column | None = None


class Erasure(NamedTuple):
    """Rows of each table that stay, and one row (``table_name``, ``row_key``) for each that goes."""
    kept: dict[str, DataFrame]
    erased: DataFrame


def _holds(condition: Column | None) -> Column:
    """False where a condition is missing or null."""
    return F.lit(False) if condition is None else F.coalesce(condition, F.lit(False))


def post_sources(posts: DataFrame, earlier: DataFrame, changes: DataFrame, messages: DataFrame,
                 records: DataFrame, authors: Mapping[str, str]) -> dict[str, Source]:
    """The tables that hold posts, and how each names the ``authors`` (user ids with usernames).

    DELETE events hold no content and stay. A message that is no JSON object belongs to an author whose
    quoted id occurs in it.
    """
    ids, names = list(authors), list(authors.values())
    decoded = decode_messages(messages, keep=tuple(messages.columns)).select(
        *messages.columns, "corrupt", "id", "user_id")
    quoted = reduce(Column.__or__, (F.contains("value", F.lit(f'"{i}"')) for i in ids), F.lit(False))
    key, user = F.col("id"), F.col("user_id")
    return {
        "post_store": Source(posts, posts.columns, key, key, user, ids),
        "post_store_prev": Source(earlier, earlier.columns, key, key, user, ids),
        "post_changes": Source(changes, changes.columns, F.col("change_seq").cast("string"), key, user, ids,
                               exempt=F.col("op") == "DELETE"),
        "post_messages": Source(decoded, messages.columns, F.col("msg_offset").cast("string"),
                                F.coalesce("id", "msg_key"), user, ids, mentions=F.col("corrupt") & quoted),
        "csv_posts": Source(records, records.columns,
                            F.concat("file_name", F.lit(":"), F.col("line_no").cast("string")),
                            F.col("tweet_id"), F.col("username"), names),
    }


def erase_authors(sources: dict[str, Source]) -> Erasure:
    """Part the rows of the authors from all others.

    A row goes if it names a given author, or if it names no author and another row that does, in any table,
    has the same post id. Only rows without an author are joined, so whole tables are filtered where they lie.
    """
    parts = {}
    for name, s in sources.items():
        own = ~_holds(s.exempt) & (_holds(s.author.isin(s.authors)) | _holds(s.mentions))
        orphan = ~_holds(s.exempt) & s.author.isNull()
        parts[name] = s.rows.select("*", s.row_key.alias("_row_key"), s.post_id.alias("_post_id"),
                                    own.alias("_own"), orphan.alias("_orphan"))
    found = reduce(DataFrame.unionByName, (p.filter("_own").select("_post_id") for p in parts.values()))
    # Written once: each table looks the ids up twice.
    found = found.filter(F.col("_post_id").isNotNull()).distinct().checkpoint()
    kept, erased = {}, []
    for name, part in parts.items():
        orphans = part.filter(~F.col("_own") & F.col("_orphan"))
        stay = part.filter(~F.col("_own") & ~F.col("_orphan")).unionByName(
            orphans.join(found, "_post_id", "left_anti"))
        kept[name] = stay.select(*sources[name].columns)
        gone = part.filter("_own").select("_row_key").unionByName(
            orphans.join(found, "_post_id", "left_semi").select("_row_key"))
        erased.append(gone.distinct().select(F.lit(name).alias("table_name"), F.col("_row_key").alias("row_key")))
    return Erasure(kept, reduce(DataFrame.unionByName, erased))
