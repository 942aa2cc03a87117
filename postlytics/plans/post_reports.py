"""Reports over the stored post table (``post_store``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from postlytics.operators import language, posts as po, views
from postlytics.operators.spans import hourly_summaries, report_spans
from postlytics.operators.summaries import refresh_summaries, summary_counts
from postlytics.session import new_run_dir
from postlytics.streaming.commit import BatchLog
from postlytics.plans.common import STORE_NOW, UTC, table


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "post_store")


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table for jobs that run text rules on every row."""
    return table(spark, base_dir, "post_store")


def count_by_month(spark, base_dir):
    """Stored posts per month, for the monthly chart."""
    return po.count_by_month(_posts(spark, base_dir))


def count_by_language(spark, base_dir):
    """Stored posts per language code, compared exactly."""
    return po.count_by_language(_posts(spark, base_dir))


def count_by_sentiment(spark, base_dir):
    """Stored posts per stored label."""
    return po.count_by_sentiment(_posts(spark, base_dir))


def count_by_user(spark, base_dir):
    """Stored posts per author username."""
    return po.count_by_user(_posts(spark, base_dir))


def top_users(spark, base_dir, k: int = 10):
    """The ``k`` most active authors with an '@' label."""
    return po.top_users(_posts(spark, base_dir), k)


def language_preview(spark, base_dir, n: int = 5):
    """The ``n`` largest language groups, for the console report."""
    return po.language_preview(_posts(spark, base_dir), n)


def language_by_month(spark, base_dir):
    """Stored posts per month and language."""
    return po.language_by_month(_posts(spark, base_dir))


def engagement_by_sentiment(spark, base_dir):
    """Retweet and like totals and means per computed label."""
    return po.engagement_by_sentiment(_texts(spark, base_dir))


def most_retweeted_posts(spark, base_dir, k: int = 10):
    """The ``k`` posts with the most retweets."""
    return po.most_retweeted_posts(_posts(spark, base_dir), k)


def top_users_sentiment(spark, base_dir, k: int = 10):
    """Label mix of the ``k`` most active authors."""
    return po.top_users_sentiment(_texts(spark, base_dir), k)


def label_sentiment(spark, base_dir):
    """Every stored post labelled by the six-word rule, with its score."""
    return po.label_sentiment(_texts(spark, base_dir))


def monthly_sentiment(spark, base_dir):
    """Posts per month and computed label."""
    return po.monthly_sentiment(_texts(spark, base_dir))


def sentiment_by_language(spark, base_dir):
    """Label counts and shares per language."""
    return po.sentiment_by_language(_texts(spark, base_dir))


def distinct_users_by_month(spark, base_dir):
    """Exact distinct authors per month."""
    return po.distinct_users_by_month(_posts(spark, base_dir))


def approx_distinct_users_by_month(spark, base_dir):
    """Approximate distinct authors per month (HyperLogLog++)."""
    return po.approx_distinct_users_by_month(_posts(spark, base_dir))


def approx_retweet_quantiles_by_language(spark, base_dir):
    """Approximate retweet quantiles per language."""
    return po.approx_retweet_quantiles_by_language(_posts(spark, base_dir))


def extract_hashtags(spark, base_dir):
    """Hashtags of every stored post, in order, repeats kept."""
    return po.post_hashtags(_texts(spark, base_dir))


def count_by_hashtag(spark, base_dir):
    """Hashtag mentions over all stored posts."""
    return po.count_by_hashtag(_texts(spark, base_dir))


def top_hashtags(spark, base_dir, k: int = 10):
    """The ``k`` most mentioned hashtags with a '#' label."""
    return po.top_hashtags(_texts(spark, base_dir), k)


def approx_top_hashtags(spark, base_dir):
    """Heavy-hitter hashtags."""
    return po.approx_top_hashtags(_texts(spark, base_dir))


def hashtag_sentiment(spark, base_dir):
    """Mentions of each tag per computed label."""
    return po.hashtag_sentiment(_texts(spark, base_dir))


def hashtags_by_month(spark, base_dir, k: int = 10):
    """The ``k`` most mentioned tags of each month."""
    return po.hashtags_by_month(_texts(spark, base_dir), k)


def hourly_volume(spark, base_dir):
    """Posts per UTC clock hour of creation."""
    return po.hourly_volume(_posts(spark, base_dir))


def hourly_sentiment_volume(spark, base_dir):
    """Posts per creation hour and computed label."""
    return po.hourly_sentiment_volume(_texts(spark, base_dir))


def last_hours(spark, base_dir, n: int = 24):
    """The latest ``n`` non-empty hours, oldest first, with chart labels."""
    return po.last_hours(_posts(spark, base_dir), n)


def search_posts(spark, base_dir, term: str = "LaunchWeek"):
    """Posts whose text, user id or month contains ``term``, ignoring case."""
    return views.search_posts(_texts(spark, base_dir), term)


def search_recent_posts(spark, base_dir, term: str = "good"):
    """``term`` searched among the 20 newest posts only."""
    return views.search_recent_posts(_posts(spark, base_dir), term)


def recent_posts(spark, base_dir, n: int = 20):
    """The ``n`` newest posts."""
    return views.recent_posts(_posts(spark, base_dir), n)


def sort_posts(spark, base_dir, by: str = "user_id", ascending: bool = True):
    """Every post ranked by a chosen column."""
    return views.sort_posts(_posts(spark, base_dir), by, ascending)


def post_listing(spark, base_dir):
    """The list projection with an en-US creation time."""
    return views.post_listing(_posts(spark, base_dir))


def refresh_summaries_job(spark, base_dir, now=STORE_NOW, out_dir: str | None = None):
    """Replace the month, language and stored-label counts, stamped ``now``, in one commit; returns
    them read back."""
    log = BatchLog(spark, out_dir or new_run_dir(spark, "summaries"))
    log.write(0, {"post_summaries": refresh_summaries(_posts(spark, base_dir), now)})
    return log.read_latest("post_summaries")


def relabel_posts(spark, base_dir, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS, now=STORE_NOW,
                  out_dir: str | None = None):
    """Write the post table with labels and scores that fit the texts, and the label counts, in one
    commit; returns the posts that it corrected."""
    posts = _posts(spark, base_dir)
    log = BatchLog(spark, out_dir or new_run_dir(spark, "relabelled"))
    tag = log.begin(0)
    corrected = log.write_table(tag, "post_store", po.relabel(posts, positive, negative))
    counts = summary_counts(corrected, ("sentiment",))
    log.write_table(tag, "sentiment_summary",
                    counts.withColumn("last_updated", F.lit(now).cast("timestamp")))
    log.commit(0, tag)
    return po.mislabelled(posts, positive, negative)


def trending_hashtags(spark, base_dir, k: int = 10):
    """The ``k`` tags of each month whose mentions rose most against the month before."""
    return po.trending_hashtags(_posts(spark, base_dir), k)


def encode_messages(spark, base_dir, out_dir: str | None = None):
    """Every stored post as one JSON message keyed by id, written to a message folder (a
    fresh folder below the checkpoint root unless ``out_dir`` is given) and read back."""
    from postlytics.operators.ingest import encode_posts
    from postlytics.sources.messages import write_json_messages
    out = out_dir or new_run_dir(spark, "post-messages")
    write_json_messages(encode_posts(_posts(spark, base_dir)), "id", "value", out)
    return spark.read.schema("key string, value string").json(out) \
        .withColumnRenamed("key", "id")


def engagement_by_user(spark, base_dir, k: int = 10):
    """The ``k`` authors with the most retweets plus likes on their stored posts."""
    return po.engagement_by_user(_posts(spark, base_dir), k)


def hourly_volume_by_language(spark, base_dir):
    """Posts per creation hour and language, to see when each language community posts."""
    return po.hourly_volume_by_language(_posts(spark, base_dir))


def user_hashtags(spark, base_dir, k: int = 5):
    """Each author's ``k`` most used hashtags."""
    return po.user_hashtags(_texts(spark, base_dir), k)


def related_hashtags(spark, base_dir, k: int = 5):
    """The ``k`` tags that most often share each tag's posts, to find the topics and campaigns around it."""
    return po.related_hashtags(_texts(spark, base_dir), k)


# Spans of the usual report: everything, one quarter, and the last day and a half.
SPANS = [(dt.datetime(2022, 7, 1, tzinfo=UTC), dt.datetime(2024, 7, 1, tzinfo=UTC)),
         (dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2023, 4, 1, tzinfo=UTC)),
         (dt.datetime(2024, 6, 28, 18, tzinfo=UTC), dt.datetime(2024, 6, 30, 6, tzinfo=UTC))]


def report_any_span(spark, base_dir, spans=tuple(SPANS), summaries_dir: str | None = None):
    """Posts, authors, top hashtags and top users of each span, from hourly summaries.

    The summaries are written to ``summaries_dir`` (a fresh folder unless given), where later reports can read
    them with :func:`postlytics.operators.spans.report_spans`.
    """
    out = summaries_dir or new_run_dir(spark, "hourly-summaries")
    hourly_summaries(_posts(spark, base_dir)).write.parquet(out)
    return report_spans(spark.read.parquet(out), list(spans))


def detect_language(spark, base_dir):
    """Predicted language of every post with text; prints the held-out accuracy."""
    predicted, accuracy = language.detect_language(_texts(spark, base_dir))
    print(f"language detection held-out accuracy: {accuracy}")
    return predicted


# Reference SQL (DuckDB dialect, tables registered as views under their names), used by the
# tests to check the jobs above on small tables.
LABEL_SQL = """CASE WHEN list_has_any(string_split(lower(text), ' '), ['good', 'great', 'awesome'])
     THEN 'positive'
     WHEN list_has_any(string_split(lower(text), ' '), ['bad', 'awful', 'terrible'])
     THEN 'negative' ELSE 'neutral' END"""
TAGS_SQL = r"coalesce(regexp_extract_all(lower(text), '(?:^|\s)#([\p{L}\p{N}_]+)', 1), [])"

COUNT_BY_MONTH_SQL = "SELECT month, count(*) AS post_count FROM post_store GROUP BY month"
COUNT_BY_LANGUAGE_SQL = "SELECT lang, count(*) AS post_count FROM post_store GROUP BY lang"
COUNT_BY_SENTIMENT_SQL = (
    "SELECT sentiment, count(*) AS post_count FROM post_store GROUP BY sentiment")
COUNT_BY_USER_SQL = "SELECT username, count(*) AS tweet_count FROM post_store GROUP BY username"
LANGUAGE_BY_MONTH_SQL = (
    "SELECT month, lang, count(*) AS post_count FROM post_store GROUP BY month, lang")
TOP_USERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, username) AS INTEGER) AS rank,
         username, count(*) AS tweet_count, '@' || username AS label
  FROM post_store WHERE username IS NOT NULL GROUP BY username)
WHERE rank <= 10"""
LANGUAGE_PREVIEW_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, lang ASC NULLS LAST) AS INTEGER)
           AS rank, lang, count(*) AS post_count
  FROM post_store GROUP BY lang)
WHERE rank <= 5"""
ENGAGEMENT_BY_SENTIMENT_SQL = f"""
SELECT {LABEL_SQL} AS sentiment, count(*) AS posts,
       CAST(sum(retweet_count) AS BIGINT) AS retweets, CAST(sum(like_count) AS BIGINT) AS likes,
       avg(retweet_count) AS avg_retweets, avg(like_count) AS avg_likes
FROM post_store GROUP BY 1"""
MOST_RETWEETED_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC, id) AS INTEGER) AS rank,
       id, username, text, retweet_count
FROM post_store WHERE retweet_count IS NOT NULL
ORDER BY retweet_count DESC, id LIMIT 10"""
TOP_USERS_SENTIMENT_SQL = f"""
WITH top AS ({TOP_USERS_SQL})
SELECT top.rank, top.username, {LABEL_SQL} AS sentiment, count(*) AS post_count
FROM post_store p JOIN top ON p.username = top.username
GROUP BY 1, 2, 3"""
LABEL_SENTIMENT_SQL = f"""
SELECT id, {LABEL_SQL} AS sentiment,
       CASE {LABEL_SQL} WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END::DOUBLE
         AS sentiment_score
FROM post_store"""
MONTHLY_SENTIMENT_SQL = f"""
SELECT month, {LABEL_SQL} AS sentiment, count(*) AS post_count FROM post_store GROUP BY 1, 2"""
SENTIMENT_BY_LANGUAGE_SQL = f"""
SELECT lang, sentiment, post_count, post_count / sum(post_count) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, {LABEL_SQL} AS sentiment, count(*) AS post_count
      FROM post_store GROUP BY 1, 2)"""
DISTINCT_USERS_BY_MONTH_SQL = """
SELECT month, count(DISTINCT user_id) AS users, count(*) AS posts FROM post_store GROUP BY month"""
EXTRACT_HASHTAGS_SQL = f"SELECT id, {TAGS_SQL} AS hashtags FROM post_store"
COUNT_BY_HASHTAG_SQL = f"""
SELECT hashtag, count(*) AS count
FROM (SELECT unnest({TAGS_SQL}) AS hashtag FROM post_store) GROUP BY hashtag"""
TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count,
       '#' || hashtag AS label
FROM ({COUNT_BY_HASHTAG_SQL}) ORDER BY count DESC, hashtag LIMIT 10"""
HASHTAG_SENTIMENT_SQL = f"""
SELECT hashtag, sentiment, count(*) AS mentions
FROM (SELECT unnest({TAGS_SQL}) AS hashtag, {LABEL_SQL} AS sentiment FROM post_store)
GROUP BY 1, 2"""
HASHTAGS_BY_MONTH_SQL = f"""
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, hashtag)
                     AS INTEGER) AS rank, hashtag, count(*) AS mentions
  FROM (SELECT month, unnest({TAGS_SQL}) AS hashtag FROM post_store) GROUP BY month, hashtag)
WHERE rank <= 10"""
SEARCH_POSTS_SQL = """
SELECT id, user_id, text, month FROM post_store
WHERE coalesce(contains(lower(text), lower('LaunchWeek')), false)
   OR coalesce(contains(lower(user_id), lower('LaunchWeek')), false)
   OR coalesce(contains(lower(month), lower('LaunchWeek')), false)"""
RECENT_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, text, created_at, user_id, month
FROM post_store ORDER BY created_at DESC NULLS FIRST, id LIMIT 20"""
SEARCH_RECENT_POSTS_SQL = f"""
SELECT rank, id, user_id, text, month FROM ({RECENT_POSTS_SQL})
WHERE coalesce(contains(lower(text), 'good'), false)
   OR coalesce(contains(lower(user_id), 'good'), false)
   OR coalesce(contains(lower(month), 'good'), false)"""
HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS post_count
FROM post_store WHERE created_at IS NOT NULL GROUP BY 1"""
HOURLY_SENTIMENT_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, {LABEL_SQL} AS sentiment, count(*) AS post_count
FROM post_store WHERE created_at IS NOT NULL GROUP BY 1, 2"""
LAST_HOURS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hour) AS INTEGER) AS rank, hour, post_count,
       strftime(hour, '%b %-d, %-I %p') AS label, strftime(hour, '%b %-d') AS axis_label
FROM ({HOURLY_VOLUME_SQL} ORDER BY hour DESC LIMIT 24)"""
POST_LISTING_SQL = """
SELECT id, user_id, text, month, strftime(created_at, '%-m/%-d/%Y, %-I:%M:%S %p') AS created_label
FROM post_store"""
REFRESH_SUMMARIES_SQL = """
SELECT 'month' AS summary_kind, month AS summary_key, count(*) AS post_count,
       TIMESTAMPTZ '2024-08-01 00:00:00+00' AS last_updated FROM post_store GROUP BY month
UNION ALL
SELECT 'lang', lang, count(*), TIMESTAMPTZ '2024-08-01 00:00:00+00' FROM post_store GROUP BY lang
UNION ALL
SELECT 'sentiment', sentiment, count(*), TIMESTAMPTZ '2024-08-01 00:00:00+00'
FROM post_store GROUP BY sentiment"""
ENGAGEMENT_BY_USER_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(sum(retweet_count), 0)
                                          + coalesce(sum(like_count), 0) DESC, username)
              AS INTEGER) AS rank,
         username, count(*) AS posts, CAST(coalesce(sum(retweet_count), 0) AS BIGINT) AS retweets,
         CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes,
         CAST(coalesce(sum(retweet_count), 0) + coalesce(sum(like_count), 0) AS BIGINT)
           AS engagement
  FROM post_store WHERE username IS NOT NULL GROUP BY username)
WHERE rank <= 10"""
HOURLY_VOLUME_BY_LANGUAGE_SQL = """
SELECT date_trunc('hour', created_at) AS hour, lang, count(*) AS post_count
FROM post_store WHERE created_at IS NOT NULL GROUP BY 1, 2"""
USER_HASHTAGS_SQL = f"""
SELECT * FROM (
  SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, hashtag)
                        AS INTEGER) AS rank, hashtag, count(*) AS mentions
  FROM (SELECT username, unnest({TAGS_SQL}) AS hashtag FROM post_store
        WHERE username IS NOT NULL)
  GROUP BY username, hashtag)
WHERE rank <= 5"""
RELATED_HASHTAGS_SQL = f"""
WITH tags AS (SELECT DISTINCT id, unnest({TAGS_SQL}) AS hashtag FROM post_store),
counts AS (SELECT hashtag, count(*) AS posts FROM tags GROUP BY hashtag),
common AS (SELECT a.hashtag, b.hashtag AS related, count(*) AS common_posts
           FROM tags a JOIN tags b ON a.id = b.id AND a.hashtag <> b.hashtag GROUP BY 1, 2),
scored AS (SELECT c.*, c.common_posts / (x.posts + y.posts - c.common_posts) AS similarity
            FROM common c JOIN counts x ON x.hashtag = c.hashtag JOIN counts y ON y.hashtag = c.related)
SELECT hashtag, CAST(rank AS INTEGER) AS rank, related, common_posts, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY similarity DESC, related) AS rank FROM scored)
WHERE rank <= 5"""
RELABEL_POSTS_SQL = f"""
SELECT p.id, p.sentiment AS old_sentiment, l.sentiment, l.sentiment_score
FROM post_store p JOIN ({LABEL_SENTIMENT_SQL}) l ON p.id = l.id
WHERE p.sentiment IS DISTINCT FROM l.sentiment OR p.sentiment_score IS DISTINCT FROM l.sentiment_score"""
TRENDING_HASHTAGS_SQL = f"""
WITH tags AS (SELECT date_trunc('month', created_at) AS month, unnest({TAGS_SQL}) AS hashtag
              FROM post_store WHERE created_at IS NOT NULL),
counts AS (SELECT month, hashtag, count(*) AS mentions FROM tags GROUP BY month, hashtag),
compared AS (SELECT c.*, coalesce(b.mentions, 0) AS previous_mentions FROM counts c
             LEFT JOIN counts b ON b.hashtag = c.hashtag AND b.month = c.month - INTERVAL 1 MONTH)
SELECT * FROM (
  SELECT strftime(month, '%Y-%m') AS month, CAST(row_number() OVER (
           PARTITION BY month ORDER BY mentions - previous_mentions DESC, hashtag) AS INTEGER) AS rank,
         hashtag, mentions, previous_mentions
  FROM compared WHERE mentions > previous_mentions
    AND month > (SELECT min(date_trunc('month', created_at)) FROM post_store))
WHERE rank <= 10"""
