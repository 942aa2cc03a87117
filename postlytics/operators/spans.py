"""Reports on any span of whole hours from stored hourly summaries, without reading the posts again.

A summary has a bounded size however many posts its hour has: exact counts, a sketch of the distinct authors and
a sketch each of the most frequent hashtags and users. Sketches of several hours merge into one of the span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import extract_hashtags

# Registers of the author sketch, as a power of two: a relative error of about 1.2 %.
AUTHOR_REGISTERS = 13
# Names that a sketch tracks; a reported amount is off by at most about 0.0002 of all.
TRACKED = 10_000
# Least share of a reported name, between the 0.001 from which every name is reported and the 0.0005 below
# which none is, with the error of a sketch to spare on both sides.
LEAST_SHARE = 0.00075
# No more names than this can have the least share, and one place is left for null.
MOST_NAMES = int(1 / LEAST_SHARE) + 2


def hourly_summaries(posts: DataFrame) -> DataFrame:
    """One row for each UTC hour of creation with its number of posts, of named posts and of hashtags
    (``posts``, ``users``, ``mentions``) and its sketches. Posts without a creation time are left out."""
    in_hour = posts.filter(F.col("created_at").isNotNull()).withColumn("hour", F.date_trunc("hour", "created_at"))
    counts = in_hour.groupBy("hour").agg(
        F.count("*").alias("posts"), F.count("username").alias("users"),
        F.hll_sketch_agg("user_id", AUTHOR_REGISTERS).alias("author_sketch"),
        F.expr(f"approx_top_k_accumulate(username, {TRACKED})").alias("user_sketch"))
    tags = in_hour.select("hour", F.explode(extract_hashtags("text")).alias("tag")).groupBy("hour").agg(
        F.count("*").alias("mentions"),
        F.expr(f"approx_top_k_accumulate(tag, {TRACKED})").alias("hashtag_sketch"))
    return counts.join(tags, "hour", "left")


def report_spans(summaries: DataFrame, spans: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Posts, distinct authors, top hashtags and top users of each span (start included, end excluded).

    Every name with at least 0.001 of a kind's sum is reported, and none with less than 0.0005. A span without
    posts gives its number of posts and of authors as 0.
    """
    wanted = F.array(*[F.struct(F.lit(start).cast("timestamp").alias("span_start"),
                                F.lit(end).cast("timestamp").alias("span_end")) for start, end in spans])
    inside = F.filter(wanted, lambda x: (F.col("hour") >= x["span_start"]) & (F.col("hour") < x["span_end"]))
    key = ["span_start", "span_end"]
    hours = summaries.select(F.inline(inside), "*")
    counts = hours.groupBy(*key).agg(F.sum("posts").alias("posts"), F.hll_sketch_estimate(
        F.hll_union_agg("author_sketch")).alias("authors"))
    every = summaries.sparkSession.range(1).select(F.inline(wanted)).distinct()
    one_each = F.inline(F.array(*[F.struct(
        F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("name"),
        F.coalesce(kind, F.lit(0)).cast("bigint").alias("amount")) for kind in ("posts", "authors")]))

    def top(kind: str, total: str) -> DataFrame:
        merged = F.expr(f"approx_top_k_estimate(approx_top_k_combine({kind}_sketch, {TRACKED}), {MOST_NAMES})")
        found = hours.filter(F.col(total) > 0).groupBy(*key).agg(F.sum(total).alias("total"), merged.alias("top"))
        return (found.select(*key, "total", F.inline("top")).filter(
                    F.col("item").isNotNull() & (F.col("count") >= F.col("total") * LEAST_SHARE))
                .select(*key, F.lit(kind), "item", "count"))
    return (every.join(counts, key, "left").select(*key, one_each)
            .union(top("hashtag", "mentions")).union(top("user", "users")))
