"""Language identification reaches the held-out accuracy target."""

from __future__ import annotations

from postlytics.operators import language
from postlytics.plans.common import table


def test_held_out_accuracy(spark, sf001_dir):
    posts = table(spark, sf001_dir, "post_store")
    predicted, accuracy = language.detect_language(posts)
    assert accuracy is not None and accuracy >= 0.95
    codes = {r[0] for r in predicted.select("predicted_lang").distinct().collect()}
    assert codes <= set(language.LANGUAGES)
    with_text = posts.filter("text IS NOT NULL AND length(text) > 0").count()
    assert predicted.count() == with_text
