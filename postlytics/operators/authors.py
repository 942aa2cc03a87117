"""The author table, built from the profiles that come with raw messages and from stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = ["username", "followers_count", "friends_count", "verified"]


def author_table(decoded: DataFrame, posts: DataFrame) -> DataFrame:
    """One row for each author of a decoded message or a stored post.

    Each profile field is the latest one that any message of the author gives, whether or not that message can
    be stored as a post. Where none gives a username, the author's newest stored post with one does.
    ``stored_posts`` counts the author's posts, ``named_posts`` those of them that get a username from here.
    """
    profiles = decoded.filter(~F.col("corrupt") & F.col("user_id").isNotNull()).groupBy("user_id").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("msg_offset"))).alias(c) for c in PROFILE])
    # Newest first, posts without a time last, then by id.
    age = F.coalesce(-F.unix_micros("created_at"), F.lit(2 ** 63 - 1))
    stored = posts.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by("username", F.when(F.col("username").isNotNull(), F.struct(age, F.col("id")))).alias("own_name"),
        F.count("*").alias("stored_posts"), F.count_if(F.col("username").isNull()).alias("unnamed"))
    name = F.coalesce("username", "own_name")
    return profiles.join(stored, "user_id", "full_outer").select(
        "user_id", name.alias("username"), *PROFILE[1:],
        F.coalesce("stored_posts", F.lit(0)).alias("stored_posts"),
        F.when(name.isNotNull(), F.coalesce("unnamed", F.lit(0))).otherwise(0).alias("named_posts"))


def with_names(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """The posts with missing usernames filled in, all else unchanged."""
    names = authors.filter("named_posts > 0").select("user_id", F.col("username").alias("name"))
    unnamed = posts.filter("username is null").join(names, "user_id", "left")
    return posts.filter("username is not null").unionByName(
        unnamed.withColumn("username", F.col("name")).select(*posts.columns))
