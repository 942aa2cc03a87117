"""URL filter: rules first, gradient-boosted trees on lexical features for the rest.

Runs on DataFrame functions and Spark's own tree learner only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.stored import stored

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio",
            "hyphens", "entropy", "parameters", "has_fragment", "has_extension", "suffix_rate",
            "suffix_known")
# Labelled urls that a suffix counts as if it had, at the overall rate.
SUFFIX_PRIOR = 20.0


class Rule(NamedTuple):
    """Urls of ``host`` and its subdomains whose path starts with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null and without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    """The last two parts of a host."""
    return F.substring_index(host, ".", -2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``rule``, ``verdict`` of the longest rule that fits, null if none does. ``rules`` is
    a list written by hand: it becomes part of the expression."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = (((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame, url: str, suffixes: DataFrame, overall: float) -> DataFrame:
    """Add struct ``_features`` with the fields of ``FEATURES``; a null url counts as empty.

    ``suffixes`` holds ``suffix`` and ``rate``, the share of blocked urls; unknown suffixes have
    rate ``overall``.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_of(text), path_of(text)
    size = F.greatest(F.length(text), F.lit(1))
    # Shannon entropy of the characters.
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda char: (
        F.length(text) - F.length(F.replace(text, char, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, share: (
        total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)))
    features = {
        "url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_parts": F.regexp_count(host, F.lit("[^.]+")),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / size,
        "hyphens": F.regexp_count(host, F.lit("-")), "entropy": entropy,
        "parameters": F.regexp_count(F.regexp_extract(text, r"\?([^#]*)", 1), F.lit("[^&]+")),
        "has_fragment": F.contains(text, F.lit("#")),
        "has_extension": F.regexp_like(path, F.lit(r"\.[A-Za-z0-9]+$")),
        "suffix_rate": F.coalesce("_rate", F.lit(overall)), "suffix_known": F.isnotnull("_rate")}
    known = suffixes.select(F.col("suffix").alias("_suffix"), F.col("rate").alias("_rate"))
    return (urls.join(known, suffix_of(host) == F.col("_suffix"), "left")
            .withColumn("_features", F.struct(*[
                features[name].cast("double").alias(name) for name in FEATURES]))
            .drop("_suffix", "_rate"))


class UrlModel(NamedTuple):
    """Boosted trees and the suffix statistics they read."""
    trees: GBTClassificationModel | None
    suffixes: DataFrame
    overall: float


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked",
          max_rows: int = 50_000, trees: int = 12, depth: int = 4) -> UrlModel:
    """Learn from urls with a boolean label; rows without one are passed over.

    Suffix statistics come from all labelled urls, the trees from about ``max_rows`` of them, taken
    by a hash of the url, or from all if there are fewer. Without any label nothing is learned, and
    no url will be blocked.
    """
    rows = labelled.select(F.col(url).alias("url"),
                           F.col(blocked).cast("double").alias("label")).dropna(subset=["label"])
    n, overall = rows.agg(F.count("*"), F.avg("label")).first()
    overall = overall or 0.0
    suffixes = stored(rows.groupBy(suffix_of(host_of(F.col("url"))).alias("suffix"))
                      .agg(((F.sum("label") + SUFFIX_PRIOR * overall)
                            / (F.count("*") + SUFFIX_PRIOR)).alias("rate")), "suffixes")
    if not n:
        return UrlModel(None, suffixes, overall)
    place = F.xxhash64("url") / F.lit(2.0 ** 64) + 0.5
    sample = stored(_as_vectors(lexical_features(rows.filter(place <= max_rows / n), "url",
                                                 suffixes, overall)), "labelled_urls")
    learner = GBTClassifier(featuresCol="_vector", labelCol="label", maxIter=trees, maxDepth=depth,
                            seed=1)
    return UrlModel(learner.fit(sample), suffixes, overall)


def _as_vectors(rows: DataFrame) -> DataFrame:
    features = F.array(*[F.col("_features")[name] for name in FEATURES])
    return rows.withColumn("_vector", array_to_vector(features)).drop("_features")


def filter_urls(urls: DataFrame, model: UrlModel, rules: Sequence[Rule], url: str = "url",
                threshold: float = 0.5) -> DataFrame:
    """Judge every url; adds the columns ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score``, in place of any of that name.

    The longest rule that fits decides; without one (``rule`` is null) the model does, blocking from
    ``threshold``. A null url has an empty host and path and is judged like an empty one. Repeated
    rows are all kept.
    """
    rows = urls.drop("host", "path", "rule", "verdict", "block_score").withColumns(
        {"host": host_of(F.coalesce(F.col(url), F.lit(""))), "path": path_of(F.coalesce(F.col(url), F.lit("")))})
    if model.trees is None:
        scored = rows.withColumn("block_score", F.lit(0.0))
    else:
        features = _as_vectors(lexical_features(rows, url, model.suffixes, model.overall))
        shown = model.trees.copy().setPredictionCol("").setRawPredictionCol("")
        scored = (shown.setProbabilityCol("_chance").transform(features)
                  .withColumn("block_score", vector_to_array("_chance")[1])
                  .drop("_vector", "_chance"))
    ruled = scored.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    return ruled.withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("block_score") >= threshold, "block")
                              .otherwise("allow"))}).drop("_rule")
