"""Near-duplicate texts by weighted minwise hashing (BagMinHash) with exact verification.

A text is the multiset of its runs of five words (a shorter text is one run). BagMinHash draws,
for every run, Poisson processes over the weight axis, cut into dyadic intervals; the earliest
point that falls below the run's count in each of the signature's parts forms the signature, so
two signatures agree in a part with the probability of the texts' weighted Jaccard similarity.

1. Texts with the same words (case and spacing aside) become one node.
2. Signature bands put nodes into buckets. Every bucket elects the node that shares most buckets
   with others, and all members are verified against it. One such step joins a large group of
   copies with one comparison for each.
3. In buckets that still hold several classes, the members outside the largest class are compared
   with all others block by block, so no link between candidates is missed and no list of all
   pairs arises.
4. Connected components of the verified links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.llm.components import components
from postlytics.llm.stored import stored
from postlytics.llm.words import Words, mix, pieces, split_words, word_runs

RUN_WORDS = 5
# 28 bands of 7 parts: a pair at similarity 0.8 shares a band with probability 0.998, one at 0.85
# with 0.99998, one at 0.3 with 0.006.
BANDS, BAND_PARTS = 28, 7
# Members of a bucket that are compared at a time in step 3.
BLOCK, AGAINST = 256, 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_multisets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all word runs of all texts of a piece, and the text each is from, sorted
    by both. A text of one to four words has one run."""
    runs, first = word_runs(words, RUN_WORDS)
    owner = np.searchsorted(words.of, first, "right") - 1
    n_words = np.diff(words.of)
    for size in range(1, RUN_WORDS):
        short = np.flatnonzero(n_words == size)
        if len(short):
            whole = np.full(len(short), size, np.uint64)
            for i in range(size):
                whole = mix(whole + words.hash[words.of[short] + i])
            runs, owner = np.append(runs, whole), np.append(owner, short)
    both = np.sort(owner.astype(np.uint64) << np.uint64(32) | runs >> np.uint64(32))
    return both & np.uint64(0xFFFFFFFF), (both >> np.uint64(32)).astype(np.int64)


def bag_minhash(run: np.ndarray, owner: np.ndarray, texts: int, parts: int) -> np.ndarray:
    """Signatures of weighted sets: the earliest point for each text and part.

    ``run`` and ``owner`` are sorted by owner and run, a run repeated as often as it occurs.
    Processes advance together and end once they are later than all parts of their text, so the
    work is about that of reading the runs plus that of filling the signatures.
    """
    best = np.full(texts * parts, np.inf)
    latest = np.full(texts, np.inf)
    fresh = np.ones(len(run), bool)
    fresh[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(fresh)
    count = np.diff(np.append(at, len(run)))
    run, owner = run[at], owner[at]
    # The weight axis in dyadic intervals [0, 1), [1, 2), [2, 4), ...: a process for each interval
    # that begins below the count. Its points carry a weight; those at or above the count are
    # passed over, so counts of different texts see the same points as far as both reach.
    top = int(count.max(initial=0))
    lows = [0] + [1 << k for k in range(top.bit_length()) if 1 << k < top]
    chosen = [np.flatnonzero(count > low) for low in lows]
    pick = np.concatenate(chosen)
    low = np.repeat(np.array(lows, np.float64), [len(x) for x in chosen])
    seed = mix(run[pick] * _STEP + low.astype(np.uint64))
    owner, count, width = owner[pick], count[pick], np.maximum(low, 1)
    time, taken = np.zeros(len(pick)), 0
    while len(seed):
        steps = int(min(max(50_000 // len(seed), 1), 128))
        number = np.arange(taken, taken + steps, dtype=np.uint64) * _STEP
        bits = mix(seed[:, None] + number)
        times = -np.log(((bits >> np.uint64(24)) + 0.5) * 2.0 ** -40) / width[:, None]
        times[:, 0] += time
        np.cumsum(times, axis=1, out=times)
        hit = times < latest[owner][:, None]
        if low.any():
            weight = low[:, None] + width[:, None] * ((mix(bits) >> np.uint64(11)) * 2.0 ** -53)
            hit &= weight < count[:, None]
        row, column = np.nonzero(hit)
        part = (bits[row, column] & np.uint64(0xFFFFFF)) * np.uint64(parts) >> np.uint64(24)
        np.minimum.at(best, owner[row] * parts + part.astype(np.int64), times[row, column])
        latest = best.reshape(texts, parts).max(1)
        taken, time = taken + steps, times[:, -1]
        stay = time < latest[owner]
        seed, owner, count = seed[stay], owner[stay], count[stay]
        low, width, time = low[stay], width[stay], time[stay]
    return best.reshape(texts, parts)


def _band_hashes(signatures: np.ndarray) -> np.ndarray:
    bits = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_PARTS)
    bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for i in range(BAND_PARTS):
        bands = mix(bands * _STEP + bits[:, :, i])
    return bands.view(np.int64)


_SKETCH = (T.StructType().add("same1", T.LongType()).add("same2", T.LongType())
           .add("n_runs", T.IntegerType()).add("buckets", T.ArrayType(T.LongType())))


@F.arrow_udf(_SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    """Fingerprint of the word sequence, number of runs and buckets; no buckets without words."""
    same, n_runs, buckets = [], [], []
    for piece in pieces(texts):
        words = split_words(piece)
        rows = piece.last - piece.first
        has = np.flatnonzero(np.diff(words.of))
        place = np.arange(len(words.hash)) - np.repeat(words.of[:-1], np.diff(words.of))
        first = mix(words.hash + place.astype(np.uint64) * _STEP)
        prints = np.zeros((2, rows), np.uint64)
        if len(has):
            prints[0, has] = np.add.reduceat(first, words.of[has])
            prints[1, has] = np.add.reduceat(mix(first ^ _STEP), words.of[has])
        run, owner = text_multisets(words)
        bands = np.zeros((rows, BANDS), np.int64)
        sizes = np.bincount(owner, minlength=rows)
        if len(run):
            bands[:] = _band_hashes(_signatures(run, owner, rows, has))
        same.append(prints.view(np.int64))
        n_runs.append(sizes)
        buckets.append(bands)
    sizes = np.concatenate([*n_runs, np.empty(0, np.int64)]).astype(np.int32)
    flat = np.concatenate([*buckets, np.empty((0, BANDS), np.int64)])[sizes > 0].ravel()
    ends = np.append(0, np.cumsum(np.where(sizes > 0, BANDS, 0))).astype(np.int32)
    prints = np.concatenate([*same, np.empty((2, 0), np.int64)], axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(prints[0]), pa.array(prints[1]), pa.array(sizes),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
        names=["same1", "same2", "n_runs", "buckets"])


def _signatures(run: np.ndarray, owner: np.ndarray, rows: int, has: np.ndarray) -> np.ndarray:
    """Signatures of the texts that have words; zeros for the others."""
    number = np.zeros(rows, np.int64)
    number[has] = np.arange(len(has))
    out = np.zeros((rows, BANDS * BAND_PARTS))
    out[has] = bag_minhash(run, number[owner], len(has), BANDS * BAND_PARTS)
    return out


@F.arrow_udf(T.BinaryType())
def _packed_runs(texts: pa.Array) -> pa.Array:
    """Each text's runs as 32-bit numbers, the n-th occurrence of a run as a number of its own, so
    that the overlap of two multisets is that of two plain sets."""
    out = []
    for piece in pieces(texts):
        run, owner = text_multisets(split_words(piece))
        fresh = np.ones(len(run), bool)
        fresh[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(fresh)
        nth = np.arange(len(run)) - np.repeat(starts, np.diff(np.append(starts, len(run))))
        packed = (mix(run * _STEP + nth.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
        ends = np.searchsorted(owner, np.arange(piece.last - piece.first + 1))
        out += [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(out, pa.binary())


@F.arrow_udf(T.DoubleType())
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of packed multisets, row by row."""
    out = []
    for a, b in zip(left, right):
        a, b = (np.frombuffer(x.as_buffer(), "<u4") for x in (a, b))
        shared = len(np.intersect1d(a, b))
        out.append(shared / max(len(a) + len(b) - shared, 1))
    return pa.array(out, pa.float64())


@F.arrow_udf(T.ArrayType(T.StructType().add("a", T.LongType()).add("b", T.LongType())))
def _links_between(some: pa.Array, others: pa.Array, similarity: pa.Array) -> pa.Array:
    """Links from each of ``some`` to each class among ``others`` that holds a similar text."""
    out = []
    for left, right, least in zip(some.to_pylist(), others.to_pylist(), similarity.to_pylist()):
        packed = [np.frombuffer(x["runs"], "<u4") for x in right]
        sizes = np.array([len(x) for x in packed])
        labels, nodes = (np.array([x[k] for x in right]) for k in ("label", "node"))
        values, code = np.unique(np.concatenate(packed), return_inverse=True)
        starts = np.append(0, np.cumsum(sizes)[:-1])
        links = []
        for x in left:
            runs = np.frombuffer(x["runs"], "<u4")
            in_text = np.isin(values, runs)
            shared = np.add.reduceat(in_text[code], starts, dtype=np.int64)
            near = shared / (sizes + len(runs) - shared) >= least
            near &= labels != x["label"]
            _, one_each = np.unique(labels[near], return_index=True)
            links += [{"a": x["node"], "b": int(b)} for b in nodes[near][one_each]]
        out.append(links)
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id",
                    similarity: float = 0.8) -> DataFrame:
    """Class of near-duplicate texts of every row.

    Returns one row for each row of ``docs``: ``id``, ``version`` (a hash of the text, which tells
    rows of a repeated id apart), ``class_id`` (the smallest id of its class) and ``kept`` (true
    for the row of smallest id and version in each class; if that row is there several times, for
    all of them). A text that is null or has no words belongs to no class: ``class_id`` is its own
    id and ``kept`` is true. Null ids count as smallest. An empty table gives an empty result.
    Other columns are not read.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = stored(docs.select("id", F.xxhash64("text").alias("version"),
                              _sketch(F.col("text")).alias("s"))
                  .select("id", "version", "s.*"), "sketches")
    nodes = stored(rows.filter("n_runs > 0").groupBy("same1", "same2")
                   .agg(F.min(F.struct("id", "version")).alias("first"),
                        F.first("n_runs").alias("n_runs"), F.first("buckets").alias("buckets"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts")
    roots = _classes(docs, nodes, similarity)
    classes = (nodes.select("node", "first", "same1", "same2").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    heads = classes.groupBy("root").agg(F.min("first").alias("head"))
    classes = stored(classes.join(heads, "root").select("same1", "same2", "head"), "classes")
    found = rows.drop("buckets", "n_runs").join(classes, ["same1", "same2"], "left")
    alone = F.col("head").isNull()
    return found.select(
        F.col("id").alias(id), "version",
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        (alone | F.struct("id", "version").eqNullSafe(F.col("head"))).alias("kept"))


def without_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id",
                       similarity: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, with all its columns; rows that repeat an
    id and its text count as one."""
    def key(version: Column) -> Column:
        return F.struct(F.col(id).alias("id"), version.alias("version")).alias("key")

    kept = near_duplicates(docs, text, id, similarity).filter("kept").select(key(F.col("version")))
    # Both steps need the rows by this key, so whole texts are shuffled once.
    rows = docs.select(key(F.xxhash64(text)), F.struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(kept, "key", "left_semi").select("row.*")


def _classes(docs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Root of every node that is linked to another one of at least ``similarity``."""
    in_buckets = nodes.select("node", "n_runs", F.explode("buckets").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(in_buckets.join(stored(shared, "buckets"), "bucket"), "members")
    known = stored(members.groupBy("node").agg(F.sum("n").alias("known")), "known")
    runs = stored(_candidate_runs(docs, nodes.join(known, "node")), "runs")
    heads = (members.join(known, "node").groupBy("bucket")
             .agg(F.max(F.struct("known", "node", "n_runs")).alias("head"))
             .select("bucket", F.col("head.node").alias("b"), F.col("head.n_runs").alias("size")))
    to_heads = (members.join(stored(heads, "heads"), "bucket")
                .filter((F.col("node") != F.col("b"))
                        & (F.least("n_runs", "size") >= F.greatest("n_runs", "size") * similarity))
                .select(F.col("node").alias("a"), "b").distinct())
    links = stored(_similar(to_heads, runs, similarity), "verified")
    roots = components(links)
    more = stored(_links_of_the_rest(members, roots, runs, similarity), "verified")
    return roots if more.isEmpty() else components(links.unionByName(more))


def _similar(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose multisets overlap enough."""
    left = runs.select(F.col("node").alias("a"), F.col("runs").alias("runs_a"))
    right = runs.select(F.col("node").alias("b"), F.col("runs").alias("runs_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(_overlap("runs_a", "runs_b") >= similarity).select("a", "b"))


def _links_of_the_rest(members: DataFrame, roots: DataFrame, runs: DataFrame,
                       similarity: float) -> DataFrame:
    """Links between different classes that share a bucket.

    In each bucket, the members outside its largest class are compared with all members, in
    blocks of bounded size that are spread over the cluster. Buckets of two were settled before.
    """
    labelled = stored(members.select("bucket", "node").join(roots, "node", "left")
                      .select("bucket", "node", F.coalesce("root", "node").alias("label")), "labelled")
    mixed = (labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"),
                                    F.sum("n").alias("n"), F.count("*").alias("labels"))
             .filter("labels > 1 and n > 2")
             .select("bucket", F.col("main.label").alias("main"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("blocks"),
                     F.ceil(F.col("n") / AGAINST).alias("chunks")))
    texts = (labelled.join(stored(mixed, "mixed"), "bucket").join(runs, "node")
             .withColumn("member", F.struct("node", "label", "runs")))
    own = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    key = ["bucket", "block", "chunk"]
    some = (texts.filter("label != main")
            .select("bucket", own("blocks").alias("block"), every("chunks").alias("chunk"), "member")
            .groupBy(key).agg(F.collect_list("member").alias("some")))
    others = (texts.select("bucket", every("blocks").alias("block"), own("chunks").alias("chunk"),
                           "member")
              .groupBy(key).agg(F.collect_list("member").alias("others")))
    found = some.join(others, key).select(
        F.explode(_links_between("some", "others", F.lit(similarity))).alias("link"))
    return found.select("link.*").distinct()


def _candidate_runs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Packed runs of the texts of candidate nodes, read again from the documents."""
    wanted = wanted.select("node", F.col("first.id").alias("first_id"),
                           F.col("first.version").alias("first_version"))
    texts = docs.withColumn("version", F.xxhash64("text")).join(
        wanted, F.col("id").eqNullSafe(F.col("first_id"))
        & (F.col("version") == F.col("first_version")))
    # A row may be there several times.
    return (texts.select("node", _packed_runs(F.col("text")).alias("runs"))
            .groupBy("node").agg(F.first("runs").alias("runs")))
