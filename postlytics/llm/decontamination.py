"""Find benchmark items, exact or edited, in whole documents.

Items and documents are compared as sequences of words; an item of n words is found where some run of
words is within ``max_edits * n`` insertions, deletions and substitutions of it.

1. Within k edits, an item keeps at least one run of (n - k) / (k + 1) words unchanged (pigeonhole).
   Such runs place item-sized windows in the documents; no window within k edits is passed over.
2. The CGK embedding walks through a window and repeats or advances by random bits that depend on the
   word, so that few edits become few differing places (Hamming distance). Samples of places of several
   such walks are compared with the item's; a window that agrees in none is dropped.
3. The exact edit distance is computed for the windows that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.llm.words import Words, mix, pieces, split_words, word_runs

# 8 walks of 24 samples of 2 places. Where 30 % of the places agree, a window is kept with a
# probability of 1 - (1 - 0.3 ** 2) ** 192, above 0.9999.
WALKS, SAMPLES, PLACES = 8, 24, 2
# Longest run of unchanged words that is looked up.
LONGEST_SEED = 4
# Bytes of benchmark text that are searched for in one pass over the documents; bounds what is
# broadcast.
PASS_BYTES = 32 << 20
# Windows that are compared at a time, and those laid out at a time (more only where one run is in more items).
WINDOWS, LAID_OUT = 4096, 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Items(NamedTuple):
    """Benchmark items as word hashes (zeros behind the last word), and the runs they are found by."""
    ids: pa.Array
    words: np.ndarray
    sizes: np.ndarray
    edits: np.ndarray
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    samples: np.ndarray


def prepare(ids: pa.Array, texts: pa.Array, max_edits: float, min_words: int) -> Items:
    """Lay out the items of one pass, without those of fewer than ``min_words`` words."""
    rows = []
    for piece in pieces(texts):
        words = split_words(piece)
        rows += [(piece.first + i, words.hash[a:b])
                 for i, (a, b) in enumerate(zip(words.of[:-1], words.of[1:])) if b - a >= min_words]
    sizes = np.array([len(x) for _, x in rows], np.int64)
    table = np.zeros((len(rows), sizes.max(initial=1)), np.uint64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.concatenate(
        [x for _, x in rows] or [np.empty(0, np.uint64)])
    edits = (sizes * max_edits).astype(np.int64)
    unchanged = np.minimum(-(-(sizes - edits) // (edits + 1)), LONGEST_SEED)
    seeds = {}
    for length in np.unique(unchanged).tolist():
        mine = np.flatnonzero(unchanged == length)
        flat = Words(None, None, np.concatenate([rows[i][1] for i in mine]),
                     np.append(0, np.cumsum(sizes[mine])))
        runs, at = word_runs(flat, length)
        item = np.searchsorted(flat.of, at, "right") - 1
        order = np.argsort(runs, kind="stable")
        seeds[length] = runs[order], mine[item][order], (at - flat.of[item])[order]
    return Items(ids.take(pa.array([i for i, _ in rows], pa.int64())), table, sizes, edits, seeds,
                 embed(table, sizes))


def embed(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sampled places of the CGK embeddings: a hash for each window, walk and sample.

    A walk stands on a word, writes it down and goes on to the next one if a random bit, drawn for the
    step and the word, says so. Behind the last word it writes zeros. The places sampled lie in the
    first two steps for each word of an item of the same size.
    """
    count, width = windows.shape
    padded = np.zeros((count, width + 1), np.uint64)
    padded[:, :-1] = windows
    padded[:, :-1][np.arange(width) >= sizes[:, None]] = 0
    rows = np.arange(count)
    samples = np.zeros((count, WALKS, SAMPLES), np.uint64)
    chance = mix(np.arange(1, WALKS * SAMPLES * PLACES + 1, dtype=np.uint64) * _STEP)
    chance = ((chance >> np.uint64(11)) * 2.0 ** -53).reshape(WALKS, SAMPLES, PLACES)
    draws = mix(np.arange(1, 2 * width * WALKS + 1, dtype=np.uint64) * _STEP).reshape(WALKS, -1)
    for walk in range(WALKS):
        at = np.zeros(count, np.int64)
        written = np.empty((count, 2 * width), np.uint64)
        for step in range(2 * width):
            word = padded[rows, at]
            written[:, step] = word
            bit = mix(word ^ draws[walk, step]) >> np.uint64(63)
            at = np.minimum(at + bit.astype(np.int64), width)
        for place in range(PLACES):
            taken = (chance[walk, :, place] * (2 * sizes[:, None])).astype(np.int64)
            samples[:, walk] = mix(samples[:, walk] * _STEP + written[rows[:, None], taken])
    return samples.reshape(count, WALKS * SAMPLES)


def edit_distance(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray,
                  anchored: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Least edits that turn each item into a run of words of its text, and where that run ends.

    The run may begin anywhere in the text, or only at its start if ``anchored``; of equally good runs,
    the one that ends first counts. Zeros in ``texts`` fill up short rows and match nothing.
    """
    count, width = items.shape
    steps = np.arange(width + 1)
    column = np.tile(steps, (count, 1))
    rows = np.arange(count)
    best, end = column[rows, sizes].copy(), np.zeros(count, np.int64)
    for place in range(texts.shape[1]):
        word = texts[:, place]
        changed = np.empty_like(column)
        changed[:, 0] = place + 1 if anchored else 0
        differs = (items != word[:, None]) | (word == 0)[:, None]
        np.minimum(column[:, :-1] + differs, column[:, 1:] + 1, out=changed[:, 1:])
        # Words of the item that the text lacks: each costs one more than the entry before.
        column = np.minimum.accumulate(changed - steps, axis=1) + steps
        now = column[rows, sizes]
        better = now < best
        best[better], end[better] = now[better], place + 1
    return best, end


def _windows(words: Words, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, first word and item of every window that an unchanged run points to, in blocks.

    Runs that many items share are laid out a part at a time, so a common phrase takes time, not memory. A
    window may come again in a later part.
    """
    hits, passed = [], 0
    for length, (runs, item, _) in items.seeds.items():
        seen, at = word_runs(words, length)
        low = np.searchsorted(runs, seen)
        hit = np.flatnonzero(runs[np.minimum(low, len(runs) - 1)] == seen) if len(runs) else low[:0]
        many = np.searchsorted(runs, seen[hit], "right") - low[hit]
        hits.append(np.stack((at[hit], low[hit] + passed, many)))
        passed += len(item)
    hits = np.concatenate(hits, axis=1)
    hits = hits[:, np.argsort(hits[0], kind="stable")]
    items_of, offsets = (np.concatenate([seed[i] for seed in items.seeds.values()]) for i in (1, 2))
    part_of = (np.cumsum(hits[2]) - hits[2]) // LAID_OUT
    for at, low, many in np.split(hits, np.flatnonzero(np.diff(part_of)) + 1, axis=1):
        entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at = np.repeat(at, many)
        text = np.searchsorted(words.of, at, "right") - 1
        window = np.unique(np.stack((text, at - offsets[entry], items_of[entry])), axis=1)
        for start in range(0, window.shape[1], WINDOWS):
            yield tuple(window[:, start:start + WINDOWS])


def _cut(words: Words, text: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` words from ``first`` on; zeros outside the text."""
    at = first[:, None] + np.arange(width)
    inside = (at >= words.of[text][:, None]) & (at < words.of[text + 1][:, None])
    return np.where(inside, words.hash[np.clip(at, 0, len(words.hash) - 1)], np.uint64(0))


def find_items(words: Words, items: Items) -> np.ndarray:
    """Columns text, number of the item, first word, number of words and edits of all items found in a
    piece; of places of an item that overlap, the one with the fewest edits."""
    found = []
    if not len(items.ids) or not len(words.hash):
        return np.empty((5, 0), np.int64)
    width, most = items.words.shape[1], int(items.edits.max())
    for text, first, item in _windows(words, items):
        near = (embed(_cut(words, text, first, width), items.sizes[item])
                == items.samples[item]).any(1)
        text, first, item = text[near], first[near], item[near]
        # Edits before the unchanged run may have moved the beginning either way.
        region = _cut(words, text, first - most, width + 2 * most)
        edits, end = edit_distance(items.words[item], items.sizes[item], region)
        good = edits <= items.edits[item]
        text, first, item, edits, end = (x[good] for x in (text, first, item, edits, end))
        if not len(text):
            continue
        # The same backwards from the end gives the beginning.
        last = first - most + end
        back = _cut(words, text, last - width - most, width + most)[:, ::-1]
        turned = items.words[item][:, ::-1]
        shift = width - items.sizes[item]
        turned = np.take_along_axis(turned, np.minimum(
            np.arange(width) + shift[:, None], width - 1), axis=1)
        _, size = edit_distance(turned, items.sizes[item], back, anchored=True)
        found.append(np.stack((text, item, last - size - words.of[text], size, edits)))
    if not found:
        return np.empty((5, 0), np.int64)
    text, item, first, size, edits = np.concatenate(found, axis=1)
    order = np.lexsort((first, edits, item, text))
    kept: list[int] = []
    for i in order.tolist():
        mine = [j for j in kept[::-1][:64] if text[j] == text[i] and item[j] == item[i]]
        if not any(first[j] < first[i] + size[i] and first[i] < first[j] + size[j] for j in mine):
            kept.append(i)
    return np.stack((text, item, first, size, edits))[:, kept]


_FOUND = (T.StructType().add("item_id", T.LongType()).add("first_word", T.LongType())
          .add("n_words", T.LongType()).add("edits", T.LongType()))


def _passes(benchmark: DataFrame, max_edits: float, min_words: int) -> Iterator[Items]:
    """Items of the benchmark in parts of about ``PASS_BYTES``."""
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
             .dropna(subset=["text"]).distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow()
        yield prepare(part["item_id"].combine_chunks(), part["text"].combine_chunks(), max_edits, min_words)


def _places(text: Column, items: Items, spark: SparkSession) -> Column:
    """Array of the places where each text holds an item."""
    shared = spark.sparkContext.broadcast(tuple(items))

    @F.arrow_udf(T.ArrayType(_FOUND))
    def searched(texts: pa.Array) -> pa.Array:
        items, columns, counts = Items(*shared.value), [], []
        for piece in pieces(texts):
            found = find_items(split_words(piece), items)
            counts.append(np.bincount(found[0], minlength=piece.last - piece.first))
            columns.append(found[1:])
        flat = np.concatenate(columns or [np.empty((4, 0), np.int64)], axis=1)
        ends = np.append(0, np.cumsum(np.concatenate(counts or [np.empty(0, np.int64)])))
        return pa.ListArray.from_arrays(
            pa.array(ends.astype(np.int32)),
            pa.StructArray.from_arrays([items.ids.take(pa.array(flat[0])), *map(pa.array, flat[1:])],
                                       names=_FOUND.names))

    return searched(text)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", id: str = "doc_id",
                   max_edits: float = 0.2, min_words: int = 5) -> DataFrame:
    """Places where documents hold a benchmark item (``item_id``: long, ``text``).

    Returns ``id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and ``edits``, a row for each
    place; documents without any are left out. Items of fewer than ``min_words`` words say nothing about
    a document and are not searched for, nor are null texts; an item without an id is. Null and empty
    documents hold none. Repeated rows are searched each. A benchmark of more than ``PASS_BYTES`` takes several passes.
    """
    found = [docs.select(id, F.explode(_places(F.col(text), items, docs.sparkSession)).alias("_found"))
             .select(id, "_found.*") for items in _passes(benchmark, max_edits, min_words)]
    return reduce(DataFrame.unionByName, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      max_edits: float = 0.2, min_words: int = 5) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_benchmark` finds nothing, as they are."""
    for items in _passes(benchmark, max_edits, min_words):
        docs = docs.filter(F.size(_places(F.col(text), items, docs.sparkSession)) == 0)
    return docs
