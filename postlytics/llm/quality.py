"""Quality classifier by co-training on two views of a document.

One view sees the text (make-up of its characters and words), the other only the metadata that came
with the page (source, declared language and length). Both start from labelled documents; over
several rounds each labels the documents of an unlabelled pool that it is sure about, for the other
to learn from. Labelled documents kept apart then calibrate both views into one probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.llm.stored import stored
from postlytics.llm.words import SEPARATOR, pieces, split_words

# Documents below this probability of being good are rejected: only when the model is rather sure.
KEEP_FROM = 0.25
SOURCE_BUCKETS, LANGUAGE_BUCKETS = 32, 8


def _kinds() -> np.ndarray:
    """Kind of each byte: 0 lower case or non-ASCII, 1 upper case, 2 digit, 3 white space, 4 marks of
    ordinary prose, 5 any other symbol."""
    kinds = np.full(256, 5, np.uint8)
    kinds[97:123] = kinds[128:] = 0
    kinds[65:91] = 1
    kinds[48:58] = 2
    kinds[SEPARATOR] = 3
    kinds[list(b".,;:'\"-()")] = 4
    return kinds


_KINDS = _kinds()


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_view(texts: pa.Array) -> pa.Array:
    """Per text: shares of the kinds of bytes but white space, mean length of words, share of words
    without letters or digits, share that repeat the word before, share of distinct words, the most
    frequent word's share, and the logarithm of the number of words. Zeros for a text without any."""
    rows = []
    for piece in pieces(texts):
        words = split_words(piece)
        kinds = _KINDS[piece.data]
        plain = np.append(0, np.cumsum(kinds <= 2))
        wordless = plain[words.end] == plain[words.start]
        repeats = np.append(False, words.hash[1:] == words.hash[:-1])
        for i in range(piece.last - piece.first):
            at = slice(words.of[i], words.of[i + 1])
            n = at.stop - at.start
            if not n:
                rows.append(np.zeros(11))
                continue
            mine = np.bincount(kinds[piece.bounds[i]:piece.bounds[i + 1]], minlength=6)
            inside = mine.sum() - mine[3]
            ordered = np.sort(words.hash[at])
            runs = np.diff(np.flatnonzero(np.concatenate(
                ([True], ordered[1:] != ordered[:-1], [True]))))
            rows.append(np.array([
                *(mine[[0, 1, 2, 4, 5]] / inside), inside / n / 10, wordless[at].mean(),
                repeats[at][1:].sum() / n, len(runs) / n, runs.max() / n, np.log1p(n)]))
    flat = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * 11),
                                    pa.array(flat))


def metadata_view(source: Column, lang: Column, n_chars: Column) -> Column:
    """Array of hashed source and language indicators and the logarithm of the length; a null source
    or language is a value of its own, a null length counts as 0."""
    def indicators(value: Column, buckets: int) -> Column:
        bucket = F.pmod(F.xxhash64(value), F.lit(buckets))
        return F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)),
                           lambda i: (bucket == i).cast("double"))
    length = F.log1p(F.greatest(F.coalesce(n_chars, F.lit(0)), F.lit(0)).cast("double"))
    return F.concat(indicators(source, SOURCE_BUCKETS), indicators(lang, LANGUAGE_BUCKETS),
                    F.array(length))


class Linear(NamedTuple):
    """A logistic model: weights and intercept."""
    weights: list[float]
    intercept: float

    def logit(self, features: Column) -> Column:
        products = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(products, F.lit(float(self.intercept)), lambda total, x: total + x)


class QualityModel(NamedTuple):
    """Both views' models, and how their scores combine; None if nothing could be learned."""
    text: Linear
    metadata: Linear
    combined: Linear


def _fit(rows: DataFrame, features: str, label: str) -> Linear:
    learner = LogisticRegression(featuresCol="_vector", labelCol="_label", weightCol="weight",
                                 regParam=0.001, maxIter=30)
    model = learner.fit(rows.filter(F.col(label).isNotNull()).select(
        array_to_vector(features).alias("_vector"), F.col(label).cast("double").alias("_label"),
        "weight"))
    return Linear([float(x) for x in model.coefficients], float(model.intercept))


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          rounds: int = 3, sure: float = 0.97, max_rows: int = 40_000) -> QualityModel | None:
    """Learn from ``labels`` (``id``, ``quality`` 0 or 1) and from documents without a label.

    Learns from about ``max_rows`` good, as many bad and as many unlabelled documents, each taken by a
    hash of the id, or from all if there are fewer; weights restore the shares of good and bad ones.
    Contradictory labels of an id count as 0. A third of the good and a third of the bad ones is kept apart to
    calibrate the views; of very few, all serve both ends. Returns None if good or bad documents are
    lacking.
    """
    # Only these columns, so that none of the others can clash with the label and its weight.
    docs = docs.select(F.col(id).alias("_id"), F.col(text).alias("text"), "source", "lang", "n_chars")
    known = (labels.filter(F.col("quality").isin(0, 1)).groupBy(F.col(id).alias("_id"))
             .agg(F.min("quality").alias("label")))
    counts = {r["label"]: r["n"] for r in docs.select("_id").join(known, "_id", "left")
              .groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_pool, good, bad = (counts.get(label, 0) for label in (None, 1, 0))
    if not good or not bad:
        return None

    def place(of: str) -> Column:
        return F.xxhash64(F.col(of), F.lit("sample")) / F.lit(2.0 ** 64) + 0.5

    def views(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select("_id", text_view(F.col("text")).alias("text_view"), metadata_view(
            F.col("source"), F.col("lang"), F.col("n_chars")).alias("metadata_view"), *more)

    taken = min(good, max_rows) + min(bad, max_rows)
    is_good = F.col("label") == 1
    chosen = known.filter(place("_id") <= F.when(is_good, max_rows / good).otherwise(max_rows / bad))
    weight = F.when(is_good, good / min(good, max_rows)).otherwise(bad / min(bad, max_rows))
    chosen = chosen.select("_id", "label", (weight * F.lit(taken / (good + bad))).alias("weight"))
    # About twice ``max_rows`` ids at most, so the texts stay where they are.
    labelled = views(docs.join(F.broadcast(chosen), "_id"), "label", "weight")
    pool = (views(docs.filter(place("_id") <= max_rows / max(n_pool, 1))).join(known, "_id", "left_anti")
            .withColumns({"label": F.lit(None).cast(known.schema["label"].dataType), "weight": F.lit(1.0)}))
    third = F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(3)) == 0
    rows = stored(labelled.unionByName(pool).withColumn("third", third), "quality_sample")
    # Where one label has no document on one side, all of that label serve both.
    sides = {(r["label"], r["third"]) for r in rows.select("label", "third").distinct().collect()}
    few = F.coalesce(F.col("label").isin([x for x in (0, 1) if len({s for s in sides if s[0] == x}) < 2]),
                     F.lit(False))
    rows = rows.withColumns({"apart": F.col("label").isNotNull() & (F.col("third") | few),
                             "learns": F.col("label").isNull() | ~F.col("third") | few})
    learning = rows.filter("learns").withColumns(
        {"text_label": F.col("label"), "metadata_label": F.col("label")})
    for step in range(rounds):
        by_text = _fit(learning, "text_view", "text_label")
        by_metadata = _fit(learning, "metadata_view", "metadata_label")
        if step < rounds - 1:
            learning = learning.withColumns({
                "text_label": F.coalesce("label", _if_sure(by_metadata, "metadata_view", sure)),
                "metadata_label": F.coalesce("label", _if_sure(by_text, "text_view", sure))})
    scores = rows.filter("apart").withColumn("scores", F.array(
        by_text.logit(F.col("text_view")), by_metadata.logit(F.col("metadata_view"))))
    return QualityModel(by_text, by_metadata, _fit(scores, "scores", "label"))


def _if_sure(model: Linear, view: str, sure: float) -> Column:
    """The view's label where its probability is at least ``sure``, else null."""
    logit, least = model.logit(F.col(view)), float(np.log(sure / (1 - sure)))
    return F.when(logit >= least, 1).when(logit <= -least, 0)


def score(model: QualityModel | None, docs: DataFrame, text: str = "text") -> Column:
    """Probability that a document of ``docs`` is good; 1 for all without a model."""
    if model is None:
        return F.lit(1.0)
    views = F.array(
        model.text.logit(text_view(docs[text])),
        model.metadata.logit(metadata_view(docs["source"], docs["lang"], docs["n_chars"])))
    return 1 / (1 + F.exp(-model.combined.logit(views)))
