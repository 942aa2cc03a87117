"""Bounds on memory: phrases that many items share, and language codes without end."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from postlytics.llm import decontamination as dc
from postlytics.llm import languages
from postlytics.llm.words import pieces, split_words


def _found(text: str, items: dc.Items) -> set[tuple[int, ...]]:
    piece = next(pieces(pa.array([text])))
    return {tuple(x) for x in dc.find_items(split_words(piece), items).T.tolist()}


def test_a_phrase_shared_by_all_items_is_searched_in_parts(monkeypatch):
    # Made-up items of ten words, each with "of the" in the middle.
    texts = [" ".join([*(f"a{i}x{j}" for j in range(4)), "of the", *(f"b{i}x{j}" for j in range(4))])
             for i in range(2000)]
    items = dc.prepare(pa.array(range(len(texts))), pa.array(texts), 0.2, 5)
    text = " ".join(["some words of the day"] * 50 + [texts[7]] + ["end of the line"] * 50 + [texts[1234]])
    whole = _found(text, items)
    assert {x[1] for x in whole} == {7, 1234}
    monkeypatch.setattr(dc, "LAID_OUT", 5000)
    largest = []
    unique = np.unique
    monkeypatch.setattr(dc.np, "unique", lambda x, **more: largest.append(x.shape[-1]) or unique(x, **more))
    assert _found(text, items) == whole
    assert max(largest) <= 5000 + len(texts)


def test_only_the_most_frequent_languages_are_learned(spark):
    rows = [("the cat and the dog", "en")] * 5 + [("der Hund und die Katze", "de")] * 4 + [
        (f"text {i}", f"code{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert languages.train(docs, most_languages=2).languages == ["de", "en"]
    assert len(languages.train(docs).languages) == 22
