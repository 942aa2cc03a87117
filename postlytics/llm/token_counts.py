"""Token counts of a document's sections, from one encoding of the whole document.

A document is encoded once with a byte-level BPE vocabulary. Tokens of such a vocabulary cover the
text without gaps, so their lengths give each token's span; these spans are joined with the spans of
the sections. Encoding sections apart would count other tokens, as the vocabulary merges across borders.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the .tiktoken vocabularies split texts before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
CROSSING = ("first", "most")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _encoder(lines: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and the length of each token in bytes."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in lines.splitlines() if line)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={}), lengths


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, crossing: str) -> np.ndarray:
    """Number of tokens of each section; both arrays hold ends of adjoining spans, from 0.

    A token that crosses borders belongs as a whole to the section of its first byte (``first``), or to
    the one that holds most of its bytes, the earlier one if equal (``most``).
    """
    starts = np.append(0, token_ends[:-1])
    section = np.searchsorted(section_ends, starts, "right")
    if crossing == "most":
        last = np.searchsorted(section_ends, token_ends, "left")
        for token in np.flatnonzero(last > section):
            borders = np.concatenate((
                [starts[token]], section_ends[section[token]:last[token]], [token_ends[token]]))
            section[token] += int(np.diff(borders).argmax())
    return np.bincount(section, minlength=len(section_ends))


_SECTION = (T.StructType().add("section", T.IntegerType()).add("start", T.LongType())
            .add("n_chars", T.LongType()).add("n_tokens", T.LongType()))


def section_tokens(docs: DataFrame, text: str = "text", id: str = "doc_id",
                   vocabulary: str | None = None, crossing: str = "first") -> DataFrame:
    """Tokens of each line of each document.

    Sections are lines with the newline that ends them. Returns ``id``, ``section`` (from 0),
    ``start`` and ``n_chars`` (in characters of the text) and ``n_tokens``; the tokens of a document's
    sections add up to those of the whole document. ``crossing``: see :func:`allocate`. An empty or
    null text has one section without tokens. Repeated rows are counted each. ``vocabulary`` is a
    .tiktoken file that the driver can read; it is sent to the executors.
    """
    if crossing not in CROSSING:
        raise ValueError(f"crossing must be one of {CROSSING}")
    with open(vocabulary or default_vocabulary(), "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())
    loaded: list[tuple[tiktoken.Encoding, np.ndarray]] = []

    @F.arrow_udf(T.ArrayType(_SECTION))
    def counted(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(_encoder(lines.value))
        encoding, lengths = loaded[0]
        sizes, columns = [], []
        for value in texts:
            whole = value.as_py() or ""
            data = np.frombuffer(whole.encode("utf-8"), np.uint8)
            ends = np.flatnonzero(data == 10) + 1
            if not len(ends) or ends[-1] < len(data):
                ends = np.append(ends, len(data))
            tokens = encoding.encode_to_numpy(whole, disallowed_special=())
            counts = (allocate(np.cumsum(lengths[tokens]), ends, crossing) if len(tokens)
                      else np.zeros(len(ends), np.int64))
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))[np.append(0, ends)]
            sizes.append(len(ends))
            columns.append(np.stack((np.arange(len(ends)), chars[:-1], np.diff(chars), counts)))
        flat = np.concatenate(columns, axis=1) if columns else np.empty((4, 0), np.int64)
        sections = pa.StructArray.from_arrays(
            [pa.array(flat[0].astype(np.int32)), *(pa.array(x.astype(np.int64)) for x in flat[1:])],
            names=_SECTION.names)
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), sections)

    return (docs.select(F.col(id), F.explode(counted(F.col(text))).alias("_section"))
            .select(id, "_section.*"))
