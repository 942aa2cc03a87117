"""From raw documents to a training mix: a chain of stages, each written before the next begins.

Every stage takes the session, the documents its predecessor kept and the folder of tables, and returns a
DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import decontamination, languages, mixture, near_duplicates, quality
from postlytics.llm.jobs import cycled_weights
from postlytics.llm.stored import stored
from postlytics.sources.tables import read_table

# Documents whose language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the ``labels`` table, rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.score(model, docs) >= quality.KEEP_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the declared ones teach, such as those without letters.

    Where no document declares a language, all with letters are kept.
    """
    model = languages.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = languages.predict(model, F.col("text"))
    return (docs.withColumn("_found", found)
            .filter((F.col("_found.lang_pred") != languages.UNDETERMINED)
                    & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)).drop("_found"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as its weight asks, repeating small ones at most three times."""
    return mixture.mixed_texts(docs, cycled_weights(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result is a written table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
