"""Language identification learned from posts whose language code is known.

Features are hashed character 1- to 3-grams of the lower-cased text; a multinomial naive
Bayes model is fitted with Spark ML, which aggregates the per-class n-gram counts across
the cluster, and applied to every post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.session import ensure_checkpoint_dir

LANGUAGES = ("en", "es", "fr", "de", "pt", "it", "ja")


def _with_chars(posts: DataFrame) -> DataFrame:
    text = F.lower(F.col("text"))
    # Pad with spaces so word starts and ends form their own n-grams; whole words are
    # features too.
    return (posts.withColumn("_chars", F.split(F.concat(F.lit(" "), text, F.lit(" ")), ""))
            .withColumn("_words", F.split(text, r"\s+")))


def _pipeline(num_features: int) -> Pipeline:
    concat = SQLTransformer(statement="SELECT *, concat(_chars, _g2, _g3, _words) AS _grams FROM __THIS__")
    return Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="_label", handleInvalid="error"),
        NGram(n=2, inputCol="_chars", outputCol="_g2"),
        NGram(n=3, inputCol="_chars", outputCol="_g3"),
        concat,
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=num_features),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                   weightCol="_weight", smoothing=0.05, modelType="multinomial"),
    ])


def labelled_posts(posts: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    return posts.filter(F.col("lang").isin(*languages) & F.col("text").isNotNull()
                        & (F.length("text") > 0))


def holdout_split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (id not ending in '0') and held-out rows (id ending in '0')."""
    held = F.col("id").endswith("0")
    return labelled.filter(~held), labelled.filter(held)


def fit_language_model(train: DataFrame, num_features: int = 1 << 18) -> PipelineModel:
    """Fit on ``train`` with each language weighted by the inverse of its row count, so the
    largest language does not dominate the class priors."""
    rows = train.select("id", "text", "lang")
    # One row per language code: bounded by the label set.
    weights = rows.groupBy("lang").agg((F.lit(1.0) / F.count(F.lit(1))).alias("_weight"))
    weighted = rows.join(F.broadcast(weights), "lang")
    return _pipeline(num_features).fit(_with_chars(weighted))


def predict_language(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``id`` and ``predicted_lang`` for every post with non-empty text."""
    rows = posts.filter(F.col("text").isNotNull() & (F.length("text") > 0)).select("id", "text")
    indexer = model.stages[0]
    to_code = IndexToString(inputCol="_pred", outputCol="predicted_lang", labels=indexer.labels)
    scored = model.transform(_with_chars(rows).withColumn("lang", F.lit(indexer.labels[0]))
                             .withColumn("_weight", F.lit(1.0)))
    return to_code.transform(scored).select("id", "predicted_lang")


def holdout_accuracy(predicted: DataFrame, held: DataFrame) -> float | None:
    """Share of held-out posts whose predicted code equals the stored one."""
    scored = held.select("id", "lang").join(predicted, "id")
    row = scored.agg(F.avg((F.col("lang") == F.col("predicted_lang")).cast("double"))).first()
    return None if row is None else row[0]


def detect_language(posts: DataFrame, languages: Sequence[str] = LANGUAGES
                    ) -> tuple[DataFrame, float | None]:
    """Predicted language of every post with text, and the held-out accuracy.

    Predictions are computed once and written to the checkpoint folder; the accuracy joins
    them with the held-out rows' stored codes.
    """
    train, held = holdout_split(labelled_posts(posts, languages))
    model = fit_language_model(train)
    ensure_checkpoint_dir(posts.sparkSession)
    predicted = predict_language(model, posts).checkpoint(eager=True)
    return predicted, holdout_accuracy(predicted, held)
