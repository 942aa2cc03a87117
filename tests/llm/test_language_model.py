"""Parts of the language model against plain versions, and texts at the edges."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm import language_model as lm


def _plain_code_chances(counts: dict[int, int], before: dict[int, float]) -> dict[int, float]:
    """The training steps of one context, word by word over its whole class."""
    total, scale = sum(counts.values()), dict.fromkeys(before, 1.0)
    for _ in range(lm.STEPS):
        norm = sum(before[c] * scale[c] for c in before)
        for c, n in counts.items():
            scale[c] *= max(n - lm.DISCOUNT, 0) / total / (before[c] * scale[c] / norm)
    norm = sum(before[c] * scale[c] for c in before)
    return {c: before[c] * scale[c] / norm for c in before}


def test_codes_of_a_context_have_the_chances_of_a_plain_softmax():
    in_class = np.arange(3 << lm.IN_CLASS_BITS, 4 << lm.IN_CLASS_BITS, dtype=np.uint64)
    counts = {int(in_class[1]): 5, int(in_class[2]): 2, int(in_class[9]): 1}
    share = np.random.default_rng(1).random(len(in_class))
    before = dict(zip(in_class.tolist(), (share / share.sum()).tolist()))
    # Every code once without being learned, then the learned examples; another context beside them.
    codes = np.concatenate([in_class, np.repeat(np.array(list(counts), np.uint64), list(counts.values())),
                            in_class[:50]])
    learn = np.ones(len(codes), np.float32)
    learn[:len(in_class)] = 0
    contexts = np.full(len(codes), 7, np.uint64)
    contexts[-50:] = 8
    found = lm._code_chances(contexts, codes, learn, np.array([before[c] for c in codes.tolist()]))
    plain = _plain_code_chances(counts, before)
    assert found[:len(in_class)].sum() == pytest.approx(1)
    assert found[:len(in_class)] == pytest.approx([plain[c] for c in in_class.tolist()])
    assert found[1] > 0.5


def test_chances_of_all_classes_sum_to_one():
    classes = np.concatenate([np.arange(lm.CLASSES), np.full(6, 3)])
    learn = (np.arange(len(classes)) >= lm.CLASSES).astype(np.float32)
    feature = np.zeros(len(classes), np.uint64)
    found = lm._class_chances([feature, feature], classes, learn, np.full(lm.CLASSES, -math.log(lm.CLASSES)))
    assert found[:lm.CLASSES].sum() == pytest.approx(1, abs=1e-5)
    assert found[3] > 0.4


def test_frequent_contexts_are_spread_over_shares(monkeypatch):
    monkeypatch.setattr(lm, "CONTEXT_TOKENS", 100)
    n = 10_000
    shares = set()
    for number in range(40):
        block = type("Block", (), {"number": number})
        same = np.full(n, 5, np.uint64)
        shares |= set(lm._shares(np.zeros(n, np.int64), same, same, block, 40, 1000).tolist())
    assert len(shares) > 30


def test_empty_tables_null_repeated_and_very_long_texts(spark):
    schema = "doc_id long, text string, score int"
    assert lm.score_texts(spark.createDataFrame([], schema), F.lit(False)).count() == 0
    texts = [None, "", " \n ", "a b", "a b", "word " * 300_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b", 0)], schema)
    for held_out in (F.lit(False), F.lit(True), F.lit(None).cast("boolean")):
        found = {r.doc_id: r for r in lm.score_texts(docs, held_out).collect()}
        assert [found[i].n_tokens for i in range(6)] == [1, 1, 1, 3, 3, 300_001]
        assert all(math.isfinite(r.score) and r.score < 0 for r in found.values())
        assert found[3][1:] == found[4][1:] == found[None][1:]
