"""Schemas of the records the jobs exchange."""

from pyspark.sql import types as T

# The raw post message as producers publish it. ``hashtags`` is read as a variant so the
# decoder can reject arrays holding anything but strings.
RAW_MESSAGE_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ])),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("hashtags", T.VariantType()),
])

# Columns of a delivered message row (a topic record or a landed file row).
MESSAGE_ROW = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

# The keyed post table.
POST_STORE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("month", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("processed_at", T.TimestampType()),
])
POST_COLUMNS = [f.name for f in POST_STORE.fields]

# Stored count tables, one row per kind and key.
SUMMARY = T.StructType([
    T.StructField("summary_kind", T.StringType()),
    T.StructField("summary_key", T.StringType()),
    T.StructField("post_count", T.LongType()),
    T.StructField("last_updated", T.TimestampType()),
])

# Run metrics messages as the jobs emit them.
RUN_METRICS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("execution_type", T.StringType()),
    T.StructField("processing_time", T.DoubleType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("cpu_start", T.DoubleType()),
    T.StructField("cpu_end", T.DoubleType()),
    T.StructField("mem_start_bytes", T.LongType()),
    T.StructField("mem_end_bytes", T.LongType()),
    T.StructField("emitted_at", T.TimestampType()),
])

# Change events on the post table.
POST_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("month", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("committed_at", T.TimestampType()),
])

# A change event as the store stream publishes it.
CHANGE_JSON = T.StructType([f for f in POST_CHANGES.fields if f.name != "committed_at"])

# CSV export cells, one row per record.
CSV_RECORD = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweets", T.StringType()),
    T.StructField("likes", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# Enriched post message as the enrichment stream publishes it. ``msg_offset`` is the place of the raw message
# in its topic, which orders the messages of a post.
ENRICHED_MESSAGE_JSON = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
    ])),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
])

# Message that cannot be used, as published: why, and its value verbatim.
REJECTED_MESSAGE_JSON = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A message of a topic in a folder.
TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
