"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Texts are split as the vocabulary's byte-level pre-tokenizer does. Each piece is then encoded without
merging anything: for every prefix of a piece, exactly one token can be the last one of its encoding. An
automaton finds the tokens that end a prefix; the last one is that which the encoding of the rest allows
before it, because no merge crosses the border between the two. Following these last tokens from the end of
the piece back to its start gives the ids. The time is proportional to the length, whatever the text.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies split texts before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts whose characters all lie below U+0100, in less than half the time.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                 rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Pieces whose encoding a worker remembers in each of two generations, the longest one remembered, in
# characters, and pairs of tokens remembered.
REMEMBERED, LONGEST, PAIRS = 500_000, 40, 1 << 18


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 characters stand
    for themselves, the letters from U+0100 on for the other bytes in their order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {
        chr(256 + i): byte for i, byte in enumerate(others)}


class Vocabulary:
    """Merges of a byte-pair vocabulary, and the automaton of its tokens."""

    def __init__(self, data: str):
        stated = json.loads(data)
        model = stated["model"]
        letters = _byte_of_letter()
        ids = {bytes(letters[x] for x in token): number for token, number in model["vocab"].items()}
        self.data = data
        self.bytes_of = {number: token for token, number in ids.items()}
        self.size = {number: len(token) for number, token in self.bytes_of.items()}
        # Rank of the merge of two tokens, and of each token the merge that makes it; bytes have none.
        self.rank: dict[tuple[int, int], int] = {}
        self.made = dict.fromkeys(self.size, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = tuple(ids[bytes(letters[x] for x in part)] for part in (left, right))
            token = ids[self.bytes_of[pair[0]] + self.bytes_of[pair[1]]]
            self.rank[pair] = rank
            if token not in self.parts:
                self.made[token], self.parts[token] = rank, pair
        self.adjoin = lru_cache(PAIRS)(self._adjoin)
        self.tokens = ahocorasick.Automaton()
        reachable = set()
        for number in sorted(self.size, key=self.made.__getitem__):
            parts = self.parts.get(number)
            if (len(self.bytes_of[number]) == 1 if parts is None else reachable.issuperset(parts)
                    and self._adjoin(*parts, self.made[number])):
                reachable.add(number)
                self.tokens.add_word(self.bytes_of[number].decode("latin-1"), (number, self.size[number]))
        self.tokens.make_automaton()
        self.special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self.bytes_of |= {number: token.encode() for token, number in self.special.items()}

    def _adjoin(self, left: int, right: int, until: int | None = None) -> bool:
        """Whether no merge of a rank below ``until`` crosses the border between two adjoining tokens.

        Goes back in time: undoes the later one of the merges that made the two neighbours of the border,
        and asks each time whether these neighbours would have merged before they became part of more. Of
        equal merges, the one further left comes first.
        """
        left_until = right_until = len(self.rank) if until is None else until
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until and rank != until:
                return False
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece that the pre-tokenizer leaves whole."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        last, settled, adjoin = [], -1, self.adjoin
        # The tokens that end at a place come together, the longest first.
        for end, found in self.tokens.iter(data):
            if end != settled:
                before = end - found[1]
                if before < 0 or adjoin(last[before][0], found[0]):
                    last.append(found)
                    settled = end
        ids = []
        while settled >= 0:
            token, size = last[settled]
            ids.append(token)
            settled -= size
        return ids[::-1]


class _Pieces(dict):
    """Packed ids of pieces. Those met since the last generation began are at hand, those of the generation
    before are taken over when they come again, and older ones are forgotten."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.older = vocabulary, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.vocabulary.encode_piece(piece)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


class Encoder:
    """Encodes whole texts; the strings of special tokens become these tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = _Pieces(vocabulary)
        self.split, self.latin_split = regex.compile(PATTERN).findall, re.compile(LATIN_PATTERN).findall
        self.own_split = Tokenizer.from_str(vocabulary.data).pre_tokenizer.pre_tokenize_str
        self.special = {text: struct.pack("<I", number)
                        for text, number in vocabulary.special.items()}
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.borders = regex.compile(f"({'|'.join(longest_first)})") if longest_first else None

    def _pieces_of(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
            return self.latin_split(text)
        except UnicodeEncodeError:
            # Versions of Unicode differ in which of the newest characters are letters. There, the
            # vocabulary's own pre-tokenizer decides; it takes four times as long.
            if any(unicodedata.category(x) == "Cn" for x in set(text)):
                return [text[start:end] for _, (start, end) in self.own_split(text)]
            return self.split(text)

    def encode(self, text: str) -> bytes:
        if not self.borders:
            return b"".join(map(self.pieces.__getitem__, self._pieces_of(text)))
        return b"".join(
            self.special[part] if i % 2 else b"".join(map(self.pieces.__getitem__, self._pieces_of(part)))
            for i, part in enumerate(self.borders.split(text)))


@lru_cache(1)
def _encoder(data: str) -> Encoder:
    """One for each worker process, so that later tasks find the pieces that earlier ones met."""
    return Encoder(Vocabulary(data))


@lru_cache(1)
def _token_bytes(data: str) -> dict[int, bytes]:
    letters = _byte_of_letter()
    stated = json.loads(data)
    return ({number: bytes(letters[x] for x in token)
             for token, number in stated["model"]["vocab"].items()}
            | {token["id"]: token["content"].encode() for token in stated["added_tokens"]})


class Codec:
    """Columns that encode and decode with one vocabulary.

    ``vocabulary`` is a file that Spark's driver can read, by default that of :func:`default_vocabulary`; it
    is sent to the executors. It must be a byte-level BPE without a normalizer, a leading space, dropout or
    added tokens that take in neighbouring text.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | None = None):
        with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
            data = file.read()
        stated = json.loads(data)
        splitter, model = stated["pre_tokenizer"] or {}, stated["model"]
        if (model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or stated["normalizer"]
                or splitter["add_prefix_space"] or not splitter.get("use_regex", True)
                or model.get("dropout") or model.get("ignore_merges")
                or any(token[x] for token in stated["added_tokens"]
                       for x in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("the vocabulary must be a plain byte-level BPE")
        self._data = spark.sparkContext.broadcast(data)

    def encode(self, text: Column) -> Column:
        """Ids of a text as little-endian unsigned 32-bit numbers, four bytes each
        (``numpy.frombuffer(ids, "<u4")`` reads them). A null text counts as empty and has none."""
        data = self._data

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            encode = _encoder(data.value).encode
            return pa.array([encode(x.as_py() or "") for x in texts], pa.binary())

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """Text of ids that :meth:`encode` gives. Ids that the vocabulary lacks are passed over, and bytes
        that are no UTF-8 become U+FFFD. Null gives null."""
        data = self._data

        @F.arrow_udf("string")
        def decoded(packed: pa.Array) -> pa.Array:
            token = _token_bytes(data.value)
            texts = []
            for value in packed:
                numbers = np.frombuffer(value.as_py() or b"", "<u4").tolist()
                found = b"".join([token.get(number, b"") for number in numbers])
                texts.append(found.decode(errors="replace") if value.is_valid else None)
            return pa.array(texts, pa.string())

        return decoded(ids)
