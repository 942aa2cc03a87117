"""Mixture, top products, URL filter, quality and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm import (inner_products, jobs, language_model, mixture, near_duplicates, quality,
                            url_filter)


def test_mixture_meets_clamped_targets(spark):
    sizes = {"a": [5] * 40, "b": [30, 2, 9], None: [7] * 10, "c": []}
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate(
        (s, n) for s, all_of in sizes.items() for n in all_of)] + [(900, None, "a"), (901, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 8.0), (None, 1.0)], "source string, weight double")
    found = mixture.mix(docs, weights).collect()
    # 311 words; b stops at 3 * 41 = 123, the others share the rest.
    assert {r.source: round(r.target, 6) for r in found} == {"a": 94.0, "b": 123.0, None: 94.0}
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    assert taken == {"a": 94, "b": 123, None: 94}
    assert sorted(map(str, mixture.mix(docs, weights).collect())) == sorted(map(str, found))
    texts = mixture.mixed_texts(docs, weights)
    # Texts stay whole: 4 of 5 words of a's last text are due, so it is there; 3 of 7 leave one out.
    assert {r.source: r.n for r in texts.groupBy("source").agg(
        F.sum(mixture.count_words(F.col("text"))).alias("n")).collect()} == {"a": 95, "b": 123, None: 91}
    assert texts.join(docs.select("doc_id", "text"), ["doc_id", "text"]).count() == texts.count()
    assert mixture.mix(docs.limit(0), weights).count() == 0


def test_top_products_equal_brute_force(spark):
    numbers = np.random.default_rng(1).integers(-9, 9, (300, 12)) * np.linspace(3, 1, 12).astype(int)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(numbers)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = {}
    for r in inner_products.top_products(vectors, F.col("id") % 10 == 0, k=7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.id, int(r.score))
    scores = numbers @ numbers.T
    for query in range(0, 300, 10):
        best = sorted((-scores[query, i], i) for i in range(300) if i != query)[:7]
        assert [found[query][k + 1] for k in range(7)] == [(i, -s) for s, i in best]
    assert len(found) == 30


def test_url_parts_and_rules(spark):
    urls = ["https://Www.Example.COM/en/1?x#y", "http://a.net/es/", "http://notnet/es/", "x.net/es/",
            None, "http://a.net?u=/es/", "http://example.com/en/", "ftp://b.com/x://y"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    url = F.coalesce("url", F.lit(""))
    host, path = url_filter.host_of(url), url_filter.path_of(url)
    found = rows.select(host, path, url_filter.longest_rule(host, path, jobs.URL_RULES)["rule"]).collect()
    assert [tuple(r) for r in found] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.net", "/es/", "net/es/"),
        ("notnet", "/es/", None), ("", "", None), ("", "", None), ("a.net", "", None),
        ("example.com", "/en/", "example.com/en/"), ("b.com", "/x://y", "com/")]


def test_url_model_learns_from_labels(spark):
    pick = random.Random(2)
    rows = [(f"http://h{pick.randrange(9)}.org/" + ("a-1-2-3-4/" * 3 if bad else "news"), bad)
            for bad in [True, False] * 60] + [(None, None)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    model = url_filter.train(labelled, trees=3)
    found = url_filter.filter_urls(labelled, model, ()).dropna(subset=["blocked"]).collect()
    assert all((r.verdict == "block") == r.blocked for r in found)
    untrained = url_filter.train(labelled.filter("blocked is null"))
    assert {r.verdict for r in url_filter.filter_urls(labelled, untrained, ()).collect()} == {"allow"}


def test_quality_on_unseen_documents(spark, sf001_dir):
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf001_dir}/labels.parquet")
    unseen = F.pmod("doc_id", F.lit(4)) == 0
    model = quality.train(docs, labels.filter(~unseen))
    right = (docs.withColumn("kept", quality.score(model, docs) >= quality.KEEP_FROM)
             .join(labels.filter(unseen), "doc_id")
             .agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0])
    assert right > 0.97
    assert quality.train(docs, labels.limit(0)) is None


def test_language_model_scores(spark):
    texts = ["The cat sat on the mat", "the dog sat on the log", None, "", "the cat and the bird",
             "a cat sat"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") >= 28).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    count = Counter(w for words in tokens[:28] for w in words)
    total = sum(count.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(words), total)
        assert found[i].n_known == sum(count[w] > 0 for w in words)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score < 0


def test_language_model_beats_word_counts_on_held_out_texts(spark, sf001_dir):
    scores = jobs.scored_documents(spark, sf001_dir).filter("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_language_model_tells_many_contexts_apart(spark):
    # Made-up texts: 40,000 words, each always followed by the same one.
    follows = np.random.default_rng(3).permutation(40_000)
    texts = [" ".join(f"a{i} b{follows[i]}" for i in range(start, start + 100))
             for start in range(0, 40_000, 100)]
    pairs = [(1000 + i, f"a{i} b{follows[i]}") for i in range(0, 40_000, 400)]
    docs = spark.createDataFrame([*enumerate(texts * 2), *pairs], "doc_id long, text string")
    gain = (language_model.score_texts(docs, F.col("doc_id") >= 1000).filter("held_out")
            .agg(F.avg(F.col("score") - F.col("base_score"))).first()[0])
    # The second word of a pair has one in 80,000 by its count, and nearly 1 behind the first.
    assert gain > 4


def test_quality_learns_from_few_labels_among_many_documents(spark, sf001_dir):
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf001_dir}/labels.parquet")
    few = labels.filter("quality = 0").orderBy("doc_id").limit(15).union(
        labels.filter("quality = 1").orderBy("doc_id").limit(15))
    assert quality.train(docs, few, max_rows=40) is not None


def test_top_products_of_negative_ids(spark):
    vectors = spark.createDataFrame([(-1, [3.0]), (0, [1.0]), (-2, [2.0])], "id long, vector array<double>")
    found = inner_products.top_products(vectors, F.col("id") == 0, k=5).orderBy("rank").collect()
    assert [(r.id, r.score) for r in found] == [(-1, 3.0), (-2, 2.0)]


def test_columns_named_like_helpers_survive(spark, sf001_dir):
    docs = spark.createDataFrame(
        [(1, "a b c", "x", 7, 8, 9, 1), (2, "d e f", "x", 7, 8, 9, 2), (2, "d e f", "x", 7, 8, 9, 2)],
        "doc_id long, text string, source string, _id int, key int, row int, copy int")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    mixed = mixture.mixed_texts(docs, weights)
    assert {(r._id, r.key, r.row, r.copy, r.n_words) for r in mixed.collect()} == {(7, 8, 9, 1, 3)}
    single = near_duplicates.without_duplicates(docs)
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == [1, 2]
    texts = spark.read.parquet(f"{sf001_dir}/documents.parquet").withColumns(
        {"label": F.lit("x"), "weight": F.lit(0), "_id": F.lit(1)})
    labels = spark.read.parquet(f"{sf001_dir}/labels.parquet")
    model = quality.train(texts, labels)
    assert texts.select(quality.score(model, texts).alias("s")).filter("s between 0 and 1").count() == texts.count()


def test_quality_learns_from_one_label_of_each_kind(spark, sf001_dir):
    docs = spark.read.parquet(f"{sf001_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf001_dir}/labels.parquet")
    two = labels.filter("quality = 0").orderBy("doc_id").limit(1).union(
        labels.filter("quality = 1").orderBy("doc_id").limit(1))
    assert quality.train(docs, two) is not None
