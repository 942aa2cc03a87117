"""Sentiment rule and hashtag extraction on hand-made texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlytics.functions.text import extract_hashtags, sentiment_label, sentiment_score

LABELS = [
    ("A GOOD start", "positive"), ("awesome", "positive"), ("not good", "positive"),
    ("bad start but great end", "positive"), ("bad", "negative"), ("awful", "negative"),
    ("just  terrible", "negative"), ("good!", "neutral"), ("goodness", "neutral"),
    ("#awesome", "neutral"), ("so\ngood", "neutral"), ("so\tbad", "neutral"), ("", "neutral"),
    (None, "neutral"), ("bad good", "neutral"), ("TERRIBLE but Good", "positive"),
]


def test_sentiment_rule(spark):
    df = spark.createDataFrame(LABELS, "text string, expected string")
    rows = df.select("expected", sentiment_label("text").alias("got"),
                     sentiment_score(sentiment_label("text")).alias("score")).collect()
    for r in rows:
        assert r["got"] == r["expected"]
        assert r["score"] == {"positive": 1.0, "negative": -1.0, "neutral": 0.0}[r["expected"]]


def test_custom_lexicon(spark):
    df = spark.createDataFrame([("so fine",), ("meh",)], "text string")
    got = [r[0] for r in df.select(sentiment_label("text", ["fine"], ["meh"])).collect()]
    assert got == ["positive", "negative"]


@pytest.mark.parametrize("text,tags", [
    ("#A #a x#b #café, ## #日本 (#z)", ["a", "a", "café", "日本"]),
    ("#LaunchWeek and #launchweek", ["launchweek", "launchweek"]),
    ("line\n#one\ttwo #two_2", ["one", "two_2"]),
    ("#", []), ("no tags", []), (None, []),
])
def test_hashtags(spark, text, tags):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(extract_hashtags("text")).first()[0] == tags
