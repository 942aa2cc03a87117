"""Language-model scores of whole texts: exact word counts and a hashed maximum-entropy model.

Every word has a code of 16 bits of its hash, the first four of which are its class. The model gives

    P(word | context) = P(class | context) * P(code | class, context) * P(word | code)

The class comes from a softmax over features of the skipped word (the one before the last), the last word and
both together. The code in its class comes from a softmax over features of the last word with the code, then
of both words with the code. A word's share of its code follows from the exact counts, so that the model
covers any word.

Examples go to their features: all examples of a last word are sent to one share of the corpus, where its
weights live and are trained, so neither weights nor gradients travel and the number of features grows with
the corpus. A last word too frequent for one share is spread by the word before it; a frequent pair is spread
by blocks of documents, each part learning from as many examples as a share holds. Only sums for each document
return. A skipped word's weights belong to the share in which they were trained.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.llm.stored import stored
from postlytics.llm.words import mix, pieces, split_words

# Words of a block of documents; a longer document forms a block of its own.
BLOCK_WORDS = 1_500_000
# Tokens whose words are counted in one place, and examples that are learned in one place, on average.
COUNTED_TOKENS, SHARE_TOKENS = 3_000_000, 1_000_000
# Contexts with more examples than this are spread over shares.
CONTEXT_TOKENS = SHARE_TOKENS // 4
SMOOTHING = 0.1
CODE_BITS, IN_CLASS_BITS = 16, 12
CODES, CLASSES = 1 << CODE_BITS, 1 << CODE_BITS - IN_CLASS_BITS
# Size of a gradient step for classes, and what damps it where a feature was seldom seen.
RATE, DAMPING = 0.8, 0.5
# What the regulariser takes off the count of a feature, and the training steps for codes.
DISCOUNT, STEPS = 0.6, 8

_STEP = np.uint64(0x9E3779B97F4A7C15)
_END = int(mix(np.array([0xE0D], np.uint64))[0])
_BEGIN = np.uint64(0xB09)

_BLOCK = (T.StructType().add("block", T.LongType()).add("ids", T.ArrayType(T.LongType()))
          .add("held_out", T.ArrayType(T.BooleanType())).add("sizes", T.ArrayType(T.LongType()))
          .add("n_tokens", T.LongType()).add("tokens", T.BinaryType())
          .add("words", T.ArrayType(T.LongType())))
_WORDS = (T.StructType().add("share", T.LongType()).add("block", T.LongType()).add("n", T.LongType())
          .add("steps", T.BinaryType()).add("seen", T.BinaryType()))
# What returns to a block: counts of a range of its words, or sums for some of its documents.
_RETURNED = (T.StructType().add("block", T.LongType()).add("share", T.LongType()).add("n", T.LongType())
             .add("counts", T.BinaryType()).add("docs", T.BinaryType()).add("sums", T.BinaryType()))
_COUNTED = (T.StructType(_RETURNED.fields[:4]).add("code_tokens", T.ArrayType(T.LongType()))
            .add("code_words", T.ArrayType(T.LongType())))
_EXAMPLES = (T.StructType().add("share", T.LongType()).add("block", T.LongType()).add("n", T.LongType())
             .add("n_docs", T.LongType()).add("docs", T.BinaryType()).add("sizes", T.BinaryType())
             .add("before", T.BinaryType()).add("skipped", T.BinaryType()).add("code", T.BinaryType()))
_SCORES = (T.StructType().add("id", T.LongType()).add("held_out", T.BooleanType())
           .add("n_tokens", T.LongType()).add("n_known", T.LongType()).add("train_tokens", T.LongType())
           .add("base_score", T.DoubleType()).add("score", T.DoubleType()))


def _as_row(values: pa.Array) -> pa.Array:
    """An array column of one row that holds ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed: all lowest bytes first, without higher bytes that are 0 in all.
    The first byte says how many bytes a number has."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    found = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + pa.compress(found, codec="zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, n: int) -> np.ndarray:
    """The ``n`` numbers of :func:`_packed`, as unsigned ones."""
    data = packed.as_buffer()
    width, values = data[0], np.zeros((n, 8), np.uint8)
    found = pa.decompress(data[1:], int(width * n), codec="zstd")
    values[:, :width] = np.frombuffer(found, np.uint8).reshape(width, n).T
    return values.view("<u8").ravel()


def _joined(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all rows of a packed column, one row after the other."""
    return np.concatenate([_unpacked(x, n) for x, n in zip(column, sizes)])


def _split(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(sizes)[:-1])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their tokens as numbers into the block's list of words, the end of a text
    being a word of its own."""
    number = TaskContext.get().partitionId() << 32
    waiting: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]] = []
    n_waiting = 0

    def block() -> pa.RecordBatch:
        ids, held_out = (pa.concat_arrays([x[i] for x in waiting]) for i in (0, 1))
        sizes, hashes = (np.concatenate([x[i] for x in waiting]) for i in (2, 3))
        words, tokens = np.unique(hashes, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), _as_row(ids), _as_row(held_out), _as_row(pa.array(sizes)),
             pa.array([len(tokens)]), pa.array([_packed(tokens)]),
             _as_row(pa.array(words.view(np.int64)))], names=_BLOCK.names)

    for batch in batches:
        for piece in pieces(batch.column(2)):
            found = split_words(piece)
            # The end token of each text goes behind its last word.
            hashes = np.insert(found.hash, found.of[1:], np.uint64(_END))
            if waiting and n_waiting + len(hashes) > BLOCK_WORDS:
                yield block()
                number, waiting, n_waiting = number + 1, [], 0
            rows = slice(piece.first, piece.last)
            waiting.append((batch.column(0)[rows], batch.column(1)[rows],
                            np.diff(found.of) + 1, hashes))
            n_waiting += len(hashes)
    if waiting:
        yield block()


class _Block:
    """The tokens of a block, its words in ascending order of their hashes, and which tokens are learned."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.number = row["block"].as_py()
        self.tokens = _unpacked(row["tokens"], row["n_tokens"].as_py()).astype(np.int64)
        self.sizes = row["sizes"].values.to_numpy()
        self.words = row["words"].values.to_numpy().view(np.uint64)
        self.held_out = row["held_out"].values.to_numpy(zero_copy_only=False)


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its length."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(ordered)))


def _counted(part: pa.Table) -> pa.Table:
    """Count one range of words over all blocks; each block gets the counts of the words it sent. The first
    row also holds, for each code, the tokens and the distinct words of this range."""
    sizes = part["n"].to_numpy()
    words = np.concatenate([np.cumsum(_unpacked(x, n), dtype=np.uint64) for x, n in zip(part["steps"], sizes)])
    seen = _joined(part["seen"], sizes).astype(np.int64)
    # Blocks come in ascending order, which a stable sort merges.
    order = np.argsort(words, kind="stable")
    first, lengths = _runs(words[order])
    total = np.add.reduceat(seen[order], first)
    back = np.empty_like(seen)
    back[order] = np.repeat(total, lengths)
    codes = (words[order][first] % np.uint64(CODES)).astype(np.int64)
    of_codes = [np.bincount(codes, total, CODES), np.bincount(codes, total > 0, CODES)]
    return pa.table([part["block"], part["share"], part["n"],
                     pa.array([_packed(x) for x in _split(back, sizes)], pa.binary()),
                     *(pa.array([x.astype(np.int64), *[None] * (len(sizes) - 1)], pa.list_(pa.int64()))
                       for x in of_codes)], names=_COUNTED.names)


def _times(values: np.ndarray) -> np.ndarray:
    """How often each value occurs."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[which]


def _shares(last: np.ndarray, before: np.ndarray, skipped: np.ndarray, block: _Block, n_blocks: int,
            shares: int) -> np.ndarray:
    """The share of each example: that of its last word, unless the word is too frequent for one."""
    limit = CONTEXT_TOKENS / n_blocks
    keys = before.copy()
    hot = np.flatnonzero(np.bincount(last)[last] > limit)
    pairs = mix(before[hot] ^ skipped[hot] * _STEP)
    # Blocks agree on the parts of a pair, since these are powers of two.
    parts = np.exp2(np.ceil(np.log2(np.maximum(_times(pairs) / limit, 1)))).astype(np.uint64)
    keys[hot] = mix(pairs + mix(np.array([block.number], np.uint64)) % parts)
    return ((keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)


def _examples(block: _Block, n_blocks: int, shares: int) -> Iterator[pa.RecordBatch]:
    """The examples of a block, one row for each share: hashes of the two words before a token, and its code."""
    words = block.words[block.tokens]
    starts = np.cumsum(block.sizes) - block.sizes
    last, before, skipped = np.empty_like(block.tokens), np.empty_like(words), np.empty_like(words)
    last[1:], before[1:], skipped[2:] = block.tokens[:-1] + 1, words[:-1], words[:-2]
    last[starts], before[starts], skipped[starts] = 0, _BEGIN, _BEGIN
    skipped[starts[block.sizes > 1] + 1] = _BEGIN
    before, skipped = mix(before + _STEP), mix(skipped + np.uint64(7))
    share = _shares(last, before, skipped, block, n_blocks, shares)
    order = np.argsort(share.astype(np.uint16) if shares <= 1 << 16 else share, kind="stable")
    doc = np.repeat(np.arange(len(block.sizes)), block.sizes)[order]
    columns = ((before & np.uint64(0xFFFFFF))[order], (skipped & np.uint64(0xFFFF))[order],
               (words % np.uint64(CODES))[order])
    for at, n in zip(*_runs(share[order])):
        first, sizes = _runs(doc[at:at + n])
        docs = doc[at:at + n][first]
        # The lowest bit says whether the document is held out.
        steps = np.diff(docs, prepend=0) * 2 + block.held_out[docs]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
            int(share[order[at]]), block.number, int(n), len(docs), _packed(steps), _packed(sizes),
            *(_packed(x[at:at + n]) for x in columns))], names=_EXAMPLES.names)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Chances of each row. Biases are log-probabilities and weights are bounded, so no shift is needed."""
    chances = np.exp(scores)
    chances /= chances.sum(1, keepdims=True)
    return chances


def _class_chances(features: list[np.ndarray], classes: np.ndarray, learn: np.ndarray, bias: np.ndarray
                   ) -> np.ndarray:
    """Train the softmax over classes, one gradient step for each kind of feature, and return the chance of
    each example's class. A step is scaled by how often the feature met the class, and was expected to."""
    scores = np.repeat(bias.astype(np.float32)[None], len(classes), axis=0)
    for feature in features:
        order = np.argsort(feature)
        first, lengths = _runs(feature[order])
        chances = _softmax(scores)
        chances *= learn[:, None]
        expected = np.add.reduceat(chances[order], first, axis=0)
        del chances
        row = np.empty(len(order), np.int64)
        row[order] = np.repeat(np.arange(len(first)), lengths)
        met = np.bincount(row * CLASSES + classes, learn, len(first) * CLASSES).astype(np.float32)
        met = met.reshape(-1, CLASSES)
        weights = met - expected
        weights *= 2 * RATE
        weights /= met + expected + 2 * DAMPING
        scores += weights[row]
    return _softmax(scores)[np.arange(len(classes)), classes]


def _code_chances(contexts: np.ndarray, codes: np.ndarray, learn: np.ndarray, chances: np.ndarray
                  ) -> np.ndarray:
    """Train features of a context with a code, on top of the ``chances`` of codes in their class so far.

    Only pairs that occur have a weight; all other codes keep their chance relative to each other, so the sum
    over a class needs no more than those pairs. A step moves a weight by the logarithm of its observed count,
    less the regulariser's discount, over its expected one, which is 0 where the gradient is.
    """
    keys = contexts << np.uint64(CODE_BITS) | codes
    order = np.argsort(keys)
    first, lengths = _runs(keys[order])
    of_first, of_lengths = _runs(keys[order][first] >> np.uint64(IN_CLASS_BITS))
    met = np.add.reduceat(learn[order], first)
    before = chances[order[first]]
    wanted = np.maximum(met - DISCOUNT, 0) / np.maximum(
        np.repeat(np.add.reduceat(met, of_first), of_lengths), 1)
    scale = np.ones(len(first))
    for step in range(STEPS + 1):
        found = before * scale
        found /= np.repeat(np.maximum(1 + np.add.reduceat(found - before, of_first), 1e-12), of_lengths)
        if step < STEPS:
            scale *= np.where(met > 0, wanted / found, 1)
    result = np.empty(len(order))
    result[order] = np.repeat(found, lengths)
    return result


def _learned(part: pa.Table, code_totals: np.ndarray) -> pa.Table:
    """Train the weights of one share. Each block gets sums for its documents: log10 of the chances of all
    codes, each over the smoothed count of the code."""
    sizes, n_docs = part["n"].to_numpy(), part["n_docs"].to_numpy()
    before, skipped, codes = (_joined(part[x], sizes) for x in ("before", "skipped", "code"))
    docs, of_docs = (_joined(part[x], n_docs).astype(np.int64) for x in ("docs", "sizes"))
    learn = np.repeat((docs & 1) == 0, of_docs).astype(np.float32)
    both = mix(before << np.uint64(16) | skipped) >> np.uint64(CODE_BITS)
    of_classes = code_totals.reshape(CLASSES, -1).sum(1)
    classes = (codes >> np.uint64(IN_CLASS_BITS)).astype(np.int64)
    totals = code_totals[codes.astype(np.int64)]
    chances = totals / of_classes[classes]
    for contexts in (before, both):
        chances = _code_chances(contexts, codes, learn, chances)
    chances *= _class_chances([skipped, before, both], classes, learn,
                              np.log(of_classes / of_classes.sum()))
    sums = np.add.reduceat(np.log10(np.maximum(chances, 1e-300) / totals), np.cumsum(of_docs) - of_docs)
    none = pa.nulls(len(sizes), pa.binary())
    return pa.table([
        part["block"], part["share"], part["n_docs"], none,
        pa.array([_packed(x >> 1) for x in _split(docs, n_docs)], pa.binary()),
        pa.array([x.astype(np.float32).tobytes() for x in _split(sums, n_docs)], pa.binary())],
        names=_RETURNED.names)


def _scored(row: pa.Table, returned: pa.Table, n_train: int, n_words: int) -> pa.Table:
    """Scores of the documents of a block from the counts of its words and the sums of all shares."""
    row = {name: row[name][0] for name in row.column_names}
    tokens = _unpacked(row["tokens"], row["n_tokens"].as_py()).astype(np.int64)
    sizes = row["sizes"].values.to_numpy()
    starts = np.cumsum(sizes) - sizes
    returned = returned.sort_by("share")
    counted = returned.filter(returned["counts"].is_valid())
    counts = _joined(counted["counts"], counted["n"].to_numpy())
    score = np.add.reduceat(np.log10(counts + SMOOTHING)[tokens], starts)
    learned = returned.filter(returned["sums"].is_valid())
    for n, docs, sums in zip(*(learned[x] for x in ("n", "docs", "sums"))):
        score[np.cumsum(_unpacked(docs, n.as_py()).astype(np.int64))] += np.frombuffer(sums.as_buffer(), np.float32)
    base = np.log10((counts + SMOOTHING) / (n_train + SMOOTHING * (n_words + 1)))
    return pa.table([
        row["ids"].values, row["held_out"].values, pa.array(sizes),
        pa.array(np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64)),
        pa.array(np.full(len(sizes), n_train)), pa.array(np.add.reduceat(base[tokens], starts)),
        pa.array(score)], names=_SCORES.names)


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Score all texts with a model learned from those that are not ``held_out``.

    A token is a word (A-Z read as a-z) or the end of a text; null counts as empty. Returns ``id`` (a long),
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability from the smoothed counts of single words) and ``score`` (log10
    probability from the model). Repeated rows count as often as they occur. Without training texts, both
    scores are those of words never seen. Texts that were learned score higher than unseen ones.
    """
    blocks = stored(docs.select(F.col(id).cast("long"), F.coalesce(held_out, F.lit(False)), F.col(text))
                    .mapInArrow(_laid_out, _BLOCK), "blocks")
    n_blocks, n_tokens = blocks.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    ranges, shares = n_tokens // COUNTED_TOKENS + 1, n_tokens // SHARE_TOKENS + 1
    borders = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            learn = np.repeat(~block.held_out, block.sizes)
            seen = np.bincount(block.tokens[learn], minlength=len(block.words))
            cuts = np.append(np.searchsorted(block.words, borders), len(block.words))
            for share in np.flatnonzero(np.diff(cuts)).tolist():
                at = slice(cuts[share], cuts[share + 1])
                steps = np.diff(block.words[at], prepend=np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (share, block.number, len(steps), _packed(steps),
                                             _packed(seen[at]))], names=_WORDS.names)

    def send_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from _examples(_Block(row), n_blocks, shares)

    counts = stored(blocks.mapInArrow(send_words, _WORDS).groupBy("share").applyInArrow(_counted, _COUNTED),
                    "word_counts")
    # One row for each of the 65,536 codes.
    by_code = (counts.select(F.posexplode(F.arrays_zip("code_tokens", "code_words")).alias("code", "x"))
               .groupBy("code").agg(F.sum("x.code_tokens").alias("tokens"), F.sum("x.code_words").alias("words"))
               .toArrow().sort_by("code"))
    of_codes = np.zeros((2, CODES), np.int64)
    of_codes[:, by_code["code"].to_numpy()] = by_code["tokens"].to_numpy(), by_code["words"].to_numpy()
    n_train, n_words = (int(x) for x in of_codes.sum(1))
    code_totals = of_codes[0] + SMOOTHING * (of_codes[1] + 1)

    def learn(part: pa.Table) -> pa.Table:
        return _learned(part, code_totals)

    def score(row: pa.Table, returned: pa.Table) -> pa.Table:
        return _scored(row, returned, n_train, n_words)

    sums = blocks.mapInArrow(send_examples, _EXAMPLES).groupBy("share").applyInArrow(learn, _RETURNED)
    none = F.lit(None).cast("binary")
    returned = sums.unionByName(counts.select("block", "share", "n", "counts", none.alias("docs"),
                                              none.alias("sums")))
    return (blocks.drop("words").groupBy("block").cogroup(returned.groupBy("block"))
            .applyInArrow(score, _SCORES).withColumnRenamed("id", id))
