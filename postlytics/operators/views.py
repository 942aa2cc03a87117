"""Dashboard list views of the post table: search, newest posts, sorting and the listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.times import listing_time_label
from postlytics.operators.sequence import assign_sequence

SEARCH_FIELDS = ("text", "user_id", "month")
SORTABLE = ("created_at", "user_id", "month")


def matches_term(term: str, fields: tuple[str, ...] = SEARCH_FIELDS) -> Column:
    """Case-insensitive literal substring match on any field; a null field never matches."""
    needle = F.lit(term.lower())
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.coalesce(F.contains(F.lower(F.col(f)), needle), F.lit(False))
    return cond


def search_posts(posts: DataFrame, term: str) -> DataFrame:
    return posts.filter(matches_term(term)).select("id", "user_id", "text", "month")


def _recent_order() -> list[Column]:
    return [F.desc_nulls_first("created_at"), F.asc("id")]


def recent_posts(posts: DataFrame, n: int = 20) -> DataFrame:
    top = posts.select("id", "text", "created_at", "user_id", "month") \
        .orderBy(*_recent_order()).limit(n)
    w = Window.partitionBy().orderBy(*_recent_order())  # over at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "id", "text", "created_at", "user_id", "month")


def search_recent_posts(posts: DataFrame, term: str, n: int = 20) -> DataFrame:
    return recent_posts(posts, n).filter(matches_term(term)).select(
        "rank", "id", "user_id", "text", "month")


def sort_posts(posts: DataFrame, by: str = "created_at", ascending: bool = False) -> DataFrame:
    """Every post ranked by ``by``; strings by the root-locale Unicode collation, nulls last,
    ties by id. Another ``by`` keeps id order. Ranks come from a distributed sequence, not a
    single-partition window."""
    rows = posts.select("id", "user_id", "month", "created_at")
    if by in SORTABLE:
        key = F.col(by)
        if by != "created_at":
            key = F.collate(key, "UNICODE")
        primary = key.asc_nulls_last() if ascending else key.desc_nulls_last()
        order = [primary, F.asc("id")]
    else:
        order = [F.asc("id")]
    ranked = assign_sequence(rows, order, "rank", start=1)
    return ranked.select("rank", "id", "user_id", "month", "created_at")


def post_listing(posts: DataFrame) -> DataFrame:
    return posts.select("id", "user_id", "text", "month",
                        listing_time_label("created_at").alias("created_label"))
