"""Message topics as streams and folders.

Landed message files have the columns of a topic's records. Topics that jobs publish and read themselves are
in :mod:`postlytics.sources.topics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.schemas import ENRICHED_MESSAGE_JSON, REJECTED_MESSAGE_JSON

# Bounds a micro-batch: about 30 GB of files of the usual size.
MAX_FILES_PER_TRIGGER = 256


def read_message_stream(spark: SparkSession, path: str, schema: T.StructType,
                        fmt: str = "parquet",
                        max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                        options: dict[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame over landed message files (or any file-source format)."""
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Enriched post messages (rows with a JSON ``value``) as columns."""
    post = F.from_json(F.col("value"), ENRICHED_MESSAGE_JSON)
    names = [c for c in ENRICHED_MESSAGE_JSON.names if c != "user"]
    return messages.select("value", post.alias("_post")).select(
        *[F.col(f"_post.{c}") for c in names], F.col("_post.user.id").alias("user_id"),
        F.col("_post.user.username").alias("username"), "value")


def decode_rejected(messages: DataFrame) -> DataFrame:
    """Messages of the quarantine topic as columns."""
    return messages.select(F.inline(F.array(F.from_json(F.col("value"), REJECTED_MESSAGE_JSON))))


def write_json_messages(df: DataFrame, key_col: str, value_col: str, path: str,
                        mode: str = "append") -> None:
    """Write ``(key, value)`` message rows to a folder as JSON lines."""
    (df.select(F.col(key_col).cast("string").alias("key"),
               F.col(value_col).cast("string").alias("value"))
       .write.mode(mode).json(path))
