"""Near-duplicates, benchmark search, licences, token counts, languages: small texts built here."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlytics.llm import (decontamination, languages, licenses, near_duplicates, token_counts)

SCHEMA = "doc_id long, text string, copy string"


def sentences(seed: int, n: int) -> list[str]:
    """Made-up words, each rare enough to tell texts apart."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


def similarity(a: str, b: str) -> float:
    def runs(text):
        words = text.lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    x, y = runs(a), runs(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_near_duplicate_classes_equal_brute_force(spark):
    pick = random.Random(3)
    texts = []
    for group in range(12):
        base = sentences(group, 120)
        for _ in range(8):
            words = list(base)
            for _ in range(pick.randrange(6)):
                words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    # Repeated lines count as often as they occur; copies may differ in case and spacing.
    texts += ["a b c d e " * 40, "a b c d e " * 41, "a b c d e " * 10, "Ab  cd", "ab cd", "ab"]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if similarity(texts[i], texts[j]) >= 0.8 and root[i] != root[j]:
            root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i].class_id for i in range(len(texts))] == root
    assert {i for i, r in found.items() if r.kept} == set(root)


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (None, "one two three", "x"), (4, "one two three", "x"),
         (4, "one two three", "x"), (4, "another text", "x")], SCHEMA)
    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.kept) for r in found) == Counter(
        [(1, 1, True), (2, 2, True), (None, None, True), (4, None, False), (4, None, False),
         (4, 4, True)])
    left = near_duplicates.without_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 4
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_with_edits(spark):
    item, other = sentences(1, 40), sentences(2, 30)
    edited = item[:7] + ["new"] + item[7:20] + item[22:35] + ["swapped"] + item[36:]
    far = [w if i % 3 else "x" for i, w in enumerate(item)]
    fill = sentences(9, 50)
    docs = spark.createDataFrame([
        (1, " ".join(fill + item + fill), ""), (2, " ".join(fill + edited), ""),
        (3, " ".join(fill + far), ""), (4, " ".join(other).upper(), ""), (5, None, ""), (6, "", "")],
        SCHEMA)
    benchmark = spark.createDataFrame(
        [(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, fill[0])],
        "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.edits)
             for r in decontamination.find_benchmark(docs, benchmark).collect()}
    assert found == {(1, 10): (50, 40, 0), (2, 10): (50, 39, 4), (4, 11): (0, 30, 0)}
    clean = decontamination.without_benchmark(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {3, 5, 6} and clean.columns == docs.columns
    assert decontamination.find_benchmark(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("line, accepted", [
    ("MIT", True), ("GPL-3.0", False), ("GPL-3.0 OR MIT", True), ("GPL-3.0 AND MIT", False),
    ("MIT OR GPL-3.0 AND GPL-2.0", True), ("(MIT OR GPL-3.0) AND GPL-2.0", False),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR MIT", True), ("MIT */", True), ("MIT OR", True),
    ("(MIT", True), ("", None), ("OR", None)])
def test_licence_expressions(line, accepted):
    postfix = licenses.parse_expression(line)
    assert licenses.evaluate(postfix, {"mit"}.__contains__) is accepted


def test_licence_scan(spark):
    # Notices and tags below are made up for the test.
    docs = spark.createDataFrame([
        (1, "Under the MIT license; or the mit\nLICENSE."),
        (2, "code\n// SPDX-License-Identifier: Apache-2.0 OR GPL-3.0\n"),
        (3, "permit license"), (4, None), (5, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")
    rows = {r.doc_id: r.s for r in docs.select(
        "doc_id", licenses.scan_licenses(F.col("text")).alias("s")).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word) == (8, 2, 2, 6)
    assert rows[1].labels == rows[1].base_labels == "mit"
    assert (rows[2].n_base, rows[2].labels, rows[2].permissive) == (0, "apache-2.0,gpl-3.0", True)
    assert (rows[3].n_base, rows[3].first_word, rows[3].labels, rows[3].score) == (0, None, "", 0.0)
    assert (rows[4].n_words, rows[4].permissive) == (0, None)
    assert (rows[5].base_labels, rows[5].labels) == ("cc-by", "cc-by,cc-by-nc-4.0")


def test_section_tokens_add_up(spark):
    docs = spark.createDataFrame([(1, "First line.\n\n\nSchöne Grüße\nlast"), (2, None), (3, "\n")],
                                 "doc_id long, text string")
    rows = token_counts.section_tokens(docs).orderBy("doc_id", "section").collect()
    text = "First line.\n\n\nSchöne Grüße\nlast"
    assert "".join(text[r.start:r.start + r.n_chars] for r in rows if r.doc_id == 1) == text
    with open(token_counts.default_vocabulary(), "rb") as file:
        encoding, _ = token_counts._encoder(file.read())
    assert sum(r.n_tokens for r in rows if r.doc_id == 1) == len(encoding.encode_ordinary(text))
    assert [(r.section, r.n_chars, r.n_tokens) for r in rows if r.doc_id != 1] == [(0, 0, 0), (0, 1, 1)]


def test_tokens_across_borders():
    import numpy as np
    ends, sections = np.array([2, 7, 9]), np.array([3, 9])
    assert token_counts.allocate(ends, sections, "first").tolist() == [2, 1]
    assert token_counts.allocate(ends, sections, "most").tolist() == [1, 2]


def test_languages_of_unseen_texts(spark):
    pick = random.Random(5)
    parts = {"aa": ["kor", "tan", "mik"], "bb": ["ello", "ira", "uñe"]}
    rows = [(i, " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(9)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.filter("doc_id < 80"))
    odd = spark.createDataFrame([(500, None, "und"), (501, "12 !?", "und")], docs.schema)
    found = docs.filter("doc_id >= 80").unionByName(odd).select(
        "lang", languages.predict(model, F.col("text")).alias("p")).select("lang", "p.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    nothing = languages.train(docs.limit(0))
    assert docs.select(languages.predict(nothing, F.col("text"))["lang_pred"]).distinct().collect() == [("und",)]


def test_texts_stay_where_no_language_is_declared(spark):
    docs = spark.createDataFrame([(1, "Schöne Grüße", None), (2, "12 !?", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [r.doc_id for r in kept.collect()] == [1] and kept.columns == docs.columns


def test_benchmark_items_without_an_id_are_found(spark):
    item = " ".join(sentences(4, 20))
    docs = spark.createDataFrame([(1, item, ""), (2, "something else", "")], SCHEMA)
    benchmark = spark.createDataFrame([(None, item), (7, None)], "item_id long, text string")
    found = decontamination.find_benchmark(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.n_words) for r in found] == [(1, None, 20)]
    assert [r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()] == [2]
