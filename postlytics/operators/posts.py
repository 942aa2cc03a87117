"""Analytics over the stored post table: counts, mixes, top lists and hourly volume.

Every count is a hash aggregate with a map-side partial step, so a hot key (one user or
tag holding a third of the rows) is pre-aggregated before the shuffle. Top lists use
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``); per-group top lists use a ranked window filtered to ``k``,
which Spark turns into a group limit applied before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.text import (NEGATIVE_WORDS, POSITIVE_WORDS, extract_hashtags,
                                       sentiment_label, sentiment_score)


def _count(df: DataFrame, *keys: str | Column, name: str = "post_count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows in ``order`` with ``rank`` from 1 (every row when ``k`` is None).

    ``order`` must end with a unique key so ranks are deterministic.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    # The rank is taken over at most k rows (or, for k None, callers accept a sort).
    w = Window.partitionBy().orderBy(*order) if k is not None else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in ``order``, ranked from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def with_sentiment(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``sentiment`` and ``sentiment_score`` computed from the text."""
    label = sentiment_label(text_col)
    return (posts.withColumn("sentiment", label)
            .withColumn("sentiment_score", sentiment_score("sentiment")))


def label_sentiment(posts: DataFrame) -> DataFrame:
    return with_sentiment(posts.select("id", "text")).select("id", "sentiment", "sentiment_score")


def count_by_month(posts: DataFrame) -> DataFrame:
    return _count(posts, "month")


def count_by_language(posts: DataFrame) -> DataFrame:
    return _count(posts, "lang")


def count_by_sentiment(posts: DataFrame) -> DataFrame:
    """Counts per stored label, as the stored summary keeps them."""
    return _count(posts, "sentiment")


def count_by_user(posts: DataFrame) -> DataFrame:
    return _count(posts, "username", name="tweet_count")


def language_by_month(posts: DataFrame) -> DataFrame:
    return _count(posts, "month", "lang")


def monthly_sentiment(posts: DataFrame) -> DataFrame:
    """Posts per stored month and computed label."""
    return _count(posts.select("month", sentiment_label("text").alias("sentiment")),
                  "month", "sentiment")


def top_users(posts: DataFrame, k: int = 10) -> DataFrame:
    counts = count_by_user(posts.filter(F.col("username").isNotNull()))
    top = ranked(counts, [F.desc("tweet_count"), F.asc("username")], k)
    return top.select(F.col("rank").cast("int"), "username", "tweet_count",
                      F.concat(F.lit("@"), F.col("username")).alias("label"))


def language_preview(posts: DataFrame, n: int = 5) -> DataFrame:
    top = ranked(count_by_language(posts), [F.desc("post_count"), F.asc_nulls_last("lang")], n)
    return top.select(F.col("rank").cast("int"), "lang", "post_count")


def engagement_by_sentiment(posts: DataFrame) -> DataFrame:
    labelled = posts.select(sentiment_label("text").alias("sentiment"),
                            "retweet_count", "like_count")
    return labelled.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("retweet_count").alias("retweets"),
        F.sum("like_count").alias("likes"),
        F.avg("retweet_count").alias("avg_retweets"),
        F.avg("like_count").alias("avg_likes"))


def most_retweeted_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    rows = posts.filter(F.col("retweet_count").isNotNull()).select(
        "id", "username", "text", "retweet_count")
    top = ranked(rows, [F.desc("retweet_count"), F.asc("id")], k)
    return top.select(F.col("rank").cast("int"), "id", "username", "text", "retweet_count")


def top_users_sentiment(posts: DataFrame, k: int = 10) -> DataFrame:
    """Label mix of the ``k`` most active authors. The top list is at most ``k`` rows, so it
    is broadcast into the join with the posts."""
    top = top_users(posts, k).select("rank", "username")
    mine = posts.join(F.broadcast(top), "username", "inner")
    labelled = mine.select("rank", "username", sentiment_label("text").alias("sentiment"))
    return _count(labelled, "rank", "username", "sentiment")


def sentiment_by_language(posts: DataFrame) -> DataFrame:
    counts = _count(posts.select("lang", sentiment_label("text").alias("sentiment")),
                    "lang", "sentiment")
    # Window per language over at most three label rows.
    total = F.sum("post_count").over(Window.partitionBy("lang"))
    return counts.withColumn("share", F.col("post_count") / total)


def distinct_users_by_month(posts: DataFrame) -> DataFrame:
    return posts.groupBy("month").agg(F.count_distinct("user_id").alias("users"),
                                      F.count(F.lit(1)).alias("posts"))


def approx_distinct_users_by_month(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per month; ``rsd`` 0.01 keeps each estimate well inside 5%."""
    return posts.groupBy("month").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.count(F.lit(1)).alias("posts"))


def approx_retweet_quantiles_by_language(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of retweets per language from a mergeable quantile sketch;
    rank error is at most n / accuracy."""
    q = F.percentile_approx("retweet_count", [0.5, 0.9, 0.99], accuracy)
    return (posts.filter(F.col("retweet_count").isNotNull())
            .groupBy("lang")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("lang", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# -- hashtags ---------------------------------------------------------------------------

def post_hashtags(posts: DataFrame) -> DataFrame:
    return posts.select("id", extract_hashtags("text").alias("hashtags"))


def hashtag_mentions(posts: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per tag mention (repeats within a post kept)."""
    return posts.select(*keep, F.explode(extract_hashtags("text")).alias("hashtag"))


def count_by_hashtag(posts: DataFrame) -> DataFrame:
    return _count(hashtag_mentions(posts), "hashtag", name="count")


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    top = ranked(count_by_hashtag(posts), [F.desc("count"), F.asc("hashtag")], k)
    return top.select(F.col("rank").cast("int"), "hashtag", "count",
                      F.concat(F.lit("#"), F.col("hashtag")).alias("label"))


def hashtag_sentiment(posts: DataFrame) -> DataFrame:
    mentions = hashtag_mentions(posts, sentiment_label("text").alias("sentiment"))
    return _count(mentions, "hashtag", "sentiment", name="mentions")


def hashtags_by_month(posts: DataFrame, k: int = 10) -> DataFrame:
    counts = _count(hashtag_mentions(posts, "month"), "month", "hashtag", name="mentions")
    top = top_per_group(counts, ["month"], [F.desc("mentions"), F.asc("hashtag")], k)
    return top.select("month", F.col("rank").cast("int"), "hashtag", "mentions")


def approx_top_hashtags(posts: DataFrame, min_share: float = 0.001,
                        max_error_share: float = 0.0005) -> DataFrame:
    """Heavy-hitter tags: every tag with at least ``min_share`` of all mentions, none below
    ``max_error_share``, from a frequent-items sketch of bounded size."""
    # No more than 1 / max_error_share tags can have that share.
    top = F.expr(f"approx_top_k(hashtag, {math.ceil(1 / max_error_share)}, 100000)")
    found = (hashtag_mentions(posts).agg(top.alias("top"), F.count("*").alias("total"))
             .select(F.explode("top").alias("x"), "total"))
    return (found.filter(F.col("x.count") >= F.col("total") * (min_share + max_error_share) / 2)
            .select(F.col("x.item").alias("hashtag"), F.col("x.count").alias("approx_count")))


# -- time -------------------------------------------------------------------------------

def hourly_volume(posts: DataFrame) -> DataFrame:
    return _count(posts.filter(F.col("created_at").isNotNull())
                  .select(F.date_trunc("hour", "created_at").alias("hour")), "hour")


def hourly_sentiment_volume(posts: DataFrame) -> DataFrame:
    rows = posts.filter(F.col("created_at").isNotNull()).select(
        F.date_trunc("hour", "created_at").alias("hour"),
        sentiment_label("text").alias("sentiment"))
    return _count(rows, "hour", "sentiment")


def last_hours(posts: DataFrame, n: int = 24) -> DataFrame:
    """The ``n`` latest non-empty hour buckets, oldest first, with chart labels."""
    from postlytics.functions.times import hour_axis_label, hour_label
    latest = hourly_volume(posts).orderBy(F.desc("hour")).limit(n)
    w = Window.partitionBy().orderBy(F.asc("hour"))  # over at most n rows
    return latest.select(F.row_number().over(w).cast("int").alias("rank"), "hour", "post_count",
                         hour_label("hour").alias("label"),
                         hour_axis_label("hour").alias("axis_label"))


def engagement_by_user(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors whose stored posts gathered the most retweets plus likes."""
    totals = (posts.filter(F.col("username").isNotNull())
              .groupBy("username")
              .agg(F.count(F.lit(1)).alias("posts"),
                   F.coalesce(F.sum("retweet_count"), F.lit(0)).alias("retweets"),
                   F.coalesce(F.sum("like_count"), F.lit(0)).alias("likes"))
              .withColumn("engagement", F.col("retweets") + F.col("likes")))
    top = ranked(totals, [F.desc("engagement"), F.asc("username")], k)
    return top.select(F.col("rank").cast("int"), "username", "posts", "retweets", "likes",
                      "engagement")


def hourly_volume_by_language(posts: DataFrame) -> DataFrame:
    """Posts per UTC creation hour and stored language (null language its own group)."""
    return _count(posts.filter(F.col("created_at").isNotNull())
                  .select(F.date_trunc("hour", "created_at").alias("hour"), "lang"),
                  "hour", "lang")


def user_hashtags(posts: DataFrame, k: int = 5) -> DataFrame:
    """Each author's ``k`` most used tags (mentions, ties by tag), to see which authors drive
    a hot tag. The per-author limit is applied before the shuffle."""
    counts = _count(hashtag_mentions(posts.filter(F.col("username").isNotNull()), "username"),
                    "username", "hashtag", name="mentions")
    top = top_per_group(counts, ["username"], [F.desc("mentions"), F.asc("hashtag")], k)
    return top.select("username", F.col("rank").cast("int"), "hashtag", "mentions")


def related_hashtags(posts: DataFrame, k: int = 5) -> DataFrame:
    """For each tag, the ``k`` tags most similar to it: posts with both over posts with at least one.

    A tag repeated within a post counts once. Only tags that share a post are paired, so the pairs grow with
    the posts, and they are counted before they are shuffled.
    """
    tags = posts.select(F.array_distinct(extract_hashtags("text")).alias("tags"))
    single = _count(tags.select(F.explode("tags").alias("hashtag")), "hashtag", name="posts")
    # Each pair is counted once, in the order of its tags.
    pairs = (tags.filter(F.size("tags") > 1).select(F.explode("tags").alias("a"), "tags")
             .select("a", F.explode(F.filter("tags", lambda tag: tag > F.col("a"))).alias("b")))
    common = (_count(pairs, "a", "b", name="common_posts")
              .join(single.select(F.col("hashtag").alias("a"), F.col("posts").alias("posts_a")), "a")
              .join(single.select(F.col("hashtag").alias("b"), F.col("posts").alias("posts_b")), "b"))
    similarity = F.col("common_posts") / (F.col("posts_a") + F.col("posts_b") - F.col("common_posts"))
    both_ways = F.array(*(F.struct(F.col(x).alias("hashtag"), F.col(y).alias("related"))
                          for x, y in (("a", "b"), ("b", "a"))))
    related = common.select(F.inline(both_ways), "common_posts", similarity.alias("similarity"))
    top = top_per_group(related, ["hashtag"], [F.desc("similarity"), F.asc("related")], k)
    return top.select("hashtag", F.col("rank").cast("int"), "related", "common_posts", "similarity")


def trending_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar month (UTC), the ``k`` tags whose mentions rose most against the month before.

    A tag without mentions in that month rose from 0. The earliest month with posts gives no rows, and
    neither do posts without a creation time.
    """
    dated = posts.filter(F.col("created_at").isNotNull()).select(
        F.trunc("created_at", "month").alias("month"), "text")
    counts = _count(hashtag_mentions(dated, "month"), "month", "hashtag", name="mentions")
    by_tag = Window.partitionBy("hashtag").orderBy("month")  # one row a month
    follows = F.lag("month").over(by_tag) == F.add_months("month", -1)
    compared = counts.withColumn("previous_mentions", F.when(
        follows, F.lag("mentions").over(by_tag)).otherwise(F.lit(0).cast("bigint")))
    risen = compared.filter((F.col("mentions") > F.col("previous_mentions"))
                            & (F.col("month") > dated.agg(F.min("month")).scalar()))
    top = top_per_group(risen, ["month"],
                        [F.desc(F.col("mentions") - F.col("previous_mentions")), F.asc("hashtag")], k)
    return top.select(F.date_format("month", "yyyy-MM").alias("month"), F.col("rank").cast("int"),
                      "hashtag", "mentions", "previous_mentions")


def relabel(posts: DataFrame, positive: Sequence[str] = POSITIVE_WORDS,
            negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """The posts with label and score computed anew from their text."""
    return (posts.withColumn("sentiment", sentiment_label("text", positive, negative))
            .withColumn("sentiment_score", sentiment_score("sentiment")))


def mislabelled(posts: DataFrame, positive: Sequence[str] = POSITIVE_WORDS,
                negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Posts whose stored label or score differs from the computed one, with both labels."""
    stored = posts.select("id", "text", F.col("sentiment").alias("old_sentiment"),
                          F.col("sentiment_score").alias("old_score"))
    fits = (F.col("old_sentiment").eqNullSafe(F.col("sentiment"))
            & F.col("old_score").eqNullSafe(F.col("sentiment_score")))
    return (relabel(stored, positive, negative).filter(~fits)
            .select("id", "old_sentiment", "sentiment", "sentiment_score"))
