"""Change events on the post table and the stored summaries behind the charts."""

from __future__ import annotations

from postlytics.operators import changes as ch
from postlytics.operators import summaries as su
from postlytics.plans.common import table


def change_feed(spark, base_dir):
    """Events turning the earlier snapshot into the current table."""
    before = table(spark, base_dir, "post_store_prev")
    after = table(spark, base_dir, "post_store")
    return ch.change_feed(before, after)


def apply_changes(spark, base_dir):
    """The post table after all change events."""
    return ch.apply_changes(table(spark, base_dir, "post_store"),
                            table(spark, base_dir, "post_changes"))


def summaries_after_changes(spark, base_dir):
    """Month, language and label counts after all change events."""
    return su.summary_counts(apply_changes(spark, base_dir))


def share_of_posts(spark, base_dir):
    """Language and label shares of the stored summaries, as whole percents."""
    return su.share_of_posts(table(spark, base_dir, "post_summaries"))


def month_chart(spark, base_dir):
    return su.month_chart(table(spark, base_dir, "post_summaries"))


def language_chart(spark, base_dir):
    return su.language_chart(table(spark, base_dir, "post_summaries"))


def sentiment_chart(spark, base_dir):
    return su.sentiment_chart(table(spark, base_dir, "post_summaries"))


# Reference SQL (DuckDB dialect) for the jobs above.
CHANGE_FEED_SQL = """
SELECT CASE WHEN b.id IS NULL THEN 'INSERT' WHEN a.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
         AS op,
       coalesce(a.id, b.id) AS id, a.text, a.retweet_count, a.sentiment, a.processed_at
FROM post_store_prev b FULL OUTER JOIN post_store a ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR a.text IS DISTINCT FROM b.text OR a.created_at IS DISTINCT FROM b.created_at
   OR a.month IS DISTINCT FROM b.month OR a.user_id IS DISTINCT FROM b.user_id
   OR a.username IS DISTINCT FROM b.username OR a.lang IS DISTINCT FROM b.lang
   OR a.retweet_count IS DISTINCT FROM b.retweet_count
   OR a.reply_count IS DISTINCT FROM b.reply_count
   OR a.like_count IS DISTINCT FROM b.like_count
   OR a.quote_count IS DISTINCT FROM b.quote_count
   OR a.sentiment IS DISTINCT FROM b.sentiment
   OR a.sentiment_score IS DISTINCT FROM b.sentiment_score
   OR a.processed_at IS DISTINCT FROM b.processed_at"""

# Replays the events per id in change_seq order with a running state: presence flips on
# INSERT and DELETE; an UPDATE only counts while the id is present.
APPLY_CHANGES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM post_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')),
base AS (SELECT id, -1 AS change_seq, 'BASE' AS op, text, created_at, month, user_id, username,
                lang, retweet_count, like_count, sentiment, sentiment_score FROM post_store),
allev AS (
  SELECT id, change_seq, op, text, created_at, month, user_id, username, lang, retweet_count,
         like_count, sentiment, sentiment_score FROM ev
  UNION ALL SELECT * FROM base),
marked AS (
  SELECT *, max(CASE WHEN op IN ('INSERT', 'DELETE', 'BASE') THEN change_seq END)
              OVER (PARTITION BY id ORDER BY change_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_decided
  FROM allev),
decided AS (
  SELECT m.*, d.op AS decided_op FROM marked m
  LEFT JOIN allev d ON d.id = m.id AND d.change_seq = m.last_decided),
effective AS (
  SELECT * FROM decided
  WHERE op IN ('INSERT', 'BASE') OR (op = 'UPDATE' AND decided_op IN ('INSERT', 'BASE'))
     OR op = 'DELETE'),
final AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) AS rn FROM effective)
SELECT id, text, created_at, month, user_id, username, lang, retweet_count, like_count,
       sentiment, sentiment_score
FROM final WHERE rn = 1 AND op <> 'DELETE'"""

SUMMARIES_AFTER_CHANGES_SQL = f"""
WITH t AS ({APPLY_CHANGES_SQL})
SELECT 'month' AS summary_kind, month AS summary_key, count(*) AS post_count FROM t GROUP BY month
UNION ALL SELECT 'lang', lang, count(*) FROM t GROUP BY lang
UNION ALL SELECT 'sentiment', sentiment, count(*) FROM t GROUP BY sentiment"""

SHARE_OF_POSTS_SQL = """
SELECT summary_kind, summary_key, post_count,
       CASE WHEN sum(post_count) OVER (PARTITION BY summary_kind) <> 0
            THEN CAST(floor(post_count * 100.0 / sum(post_count) OVER (PARTITION BY summary_kind)
                            + 0.5) AS BIGINT) END AS percent
FROM post_summaries WHERE summary_kind IN ('lang', 'sentiment')"""

MONTH_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY summary_key) AS INTEGER) AS rank, summary_key AS month,
       post_count AS count
FROM post_summaries WHERE summary_kind = 'month'"""

LANGUAGE_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC NULLS LAST, summary_key) AS INTEGER)
         AS rank, summary_key AS name, post_count AS value
FROM post_summaries WHERE summary_kind = 'lang'"""

SENTIMENT_CHART_SQL = """
SELECT summary_key AS name, post_count AS value FROM post_summaries
WHERE summary_kind = 'sentiment'"""
