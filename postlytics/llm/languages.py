"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters with one blank between words; every run of one to three of
these characters counts. The model is a table of log-probabilities, languages by hash buckets,
of fixed size for each language; it is broadcast, and whole texts are scored with numpy in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.llm.words import pieces

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
UNDETERMINED = "und"
# Unicode assigns no letters beyond this code point.
_CODE_POINTS = 0x323B0


def _letter_table() -> np.ndarray:
    """The lower-case letter of each code point; 0 for all that is no letter."""
    table = np.zeros(_CODE_POINTS, np.uint32)
    for code in range(_CODE_POINTS):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


_tables: list[np.ndarray] = []


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with one 0 before each word, and where each text begins in them."""
    if not _tables:
        _tables.append(_letter_table())
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    # Bytes that continue a character do not count towards the position in characters.
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
    letters = _tables[0][np.minimum(codes, _CODE_POINTS - 1)]
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
    return letters[keep], np.append(0, np.cumsum(keep))[begins]


def _ngrams(letters: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the bucket of the n-gram at every position and which of them count: those that
    hold a letter and lie within one text."""
    value = np.zeros(len(letters), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        total = len(letters) - n + 1
        if total <= 0:
            return
        value = (value[:total] * np.uint32(0x01000193)) ^ letters[n - 1:]
        counts = letters[:total] != 0
        if n > 1:
            counts |= letters[1:total + 1] != 0
        for i in range(1, n):
            ends = begins[1:] - i
            counts[ends[(ends >= 0) & (ends < total)]] = False
        if n in NGRAMS:
            spread = value * np.uint32(0x9E3779B1) + np.uint32(n)
            yield (spread ^ spread >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(17), counts


class LanguageModel(NamedTuple):
    """Log-probabilities of n-gram buckets, one column for each language, and of languages."""
    languages: list[str]
    table: np.ndarray
    prior: np.ndarray


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 5000,
          smoothing: float = 0.5, most_languages: int = 400) -> LanguageModel:
    """Learn from rows with a text and a language.

    Reads about ``per_language`` texts of each language, taken by a hash of the text, or all if
    there are fewer. Where more than ``most_languages`` values are declared, the rarest are taken for mistakes
    and not learned. Both bound the model (128 KB for each language) and the work to train it.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["n"] for r in
              labelled.groupBy("lang").agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "lang").limit(most_languages).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    # The share of each language's texts to learn from, as a table of two columns.
    shares = docs.sparkSession.createDataFrame(
        [(i, name, per_language / counts[name]) for i, name in enumerate(languages)],
        "number int, lang string, share double")
    place = (F.xxhash64("text") / F.lit(2.0 ** 64)) + 0.5
    chosen = (labelled.join(F.broadcast(shares), "lang").filter(place <= F.col("share"))
              .select("text", "number"))
    seen = np.full((BUCKETS, len(languages)), smoothing)
    total = (chosen.mapInArrow(_count_ngrams, "number int, bucket int, n long")
             .groupBy("number", "bucket").agg(F.sum("n").alias("n")).toArrow())
    seen[total["bucket"].to_numpy(), total["number"].to_numpy()] += total["n"].to_numpy()
    prior = np.array([counts[name] for name in languages], float)
    return LanguageModel(languages, np.log(seen / seen.sum(0)).astype(np.float32),
                         np.log(prior / prior.sum()))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each bucket by language, summed over a partition."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        number = batch.column(1).to_numpy()
        for piece in pieces(batch.column(0)):
            letters, begins = _letters(piece.data, piece.bounds)
            owner = np.repeat(number[piece.first:piece.last], np.diff(begins))
            for bucket, counts in _ngrams(letters, begins):
                for language in np.unique(number[piece.first:piece.last]).tolist():
                    mine = counts & (owner[:len(bucket)] == language)
                    sums[language] = sums.get(language, 0) + np.bincount(
                        bucket[mine], minlength=BUCKETS)
    for language, counts in sums.items():
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(bucket), language, np.int32)), pa.array(bucket.astype(np.int32)),
             pa.array(counts[bucket].astype(np.int64))], names=["number", "bucket", "n"])


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (its probability, 0 to 1) for each whole text.

    A text that is null or has no letter gives ``und`` and 0; so does any if nothing was learned.
    Equal probabilities go to the language that comes first by name.
    """
    shared = _broadcast(model)

    @F.arrow_udf(T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType()))
    def scored(texts: pa.Array) -> pa.Array:
        languages, table, prior = shared.value
        best, score = [], []
        for piece in pieces(texts):
            letters, begins = _letters(piece.data, piece.bounds)
            rows = piece.last - piece.first
            sums, grams = np.zeros((rows, len(languages))), np.zeros(rows)
            for bucket, counts in _ngrams(letters, begins):
                at = np.flatnonzero(counts)
                bounds = np.searchsorted(at, begins)
                has = np.flatnonzero(np.diff(bounds))
                if len(has) and languages:
                    sums[has] += np.add.reduceat(table[bucket[at]], bounds[has], axis=0,
                                                 dtype=np.float64)
                    grams[has] += np.diff(bounds)[has]
            if languages:
                sums += prior
                chances = np.exp(sums - sums.max(1, keepdims=True))
                chances /= chances.sum(1, keepdims=True)
                best.append(np.where(grams > 0, chances.argmax(1), len(languages)))
                score.append(np.where(grams > 0, chances.max(1), 0.0))
            else:
                best.append(np.zeros(rows, int))
                score.append(np.zeros(rows))
        names = np.array([*languages, UNDETERMINED], object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.concatenate(best or [np.empty(0, int)])], pa.string()),
             pa.array(np.concatenate(score or [np.empty(0)]))], names=["lang_pred", "score"])

    return scored(text)


def _broadcast(model: LanguageModel):
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession().sparkContext.broadcast(tuple(model))
