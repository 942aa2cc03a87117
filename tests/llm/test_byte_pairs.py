"""Byte-pair encoding against the tokenizers library, on texts built here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlytics.llm import byte_pairs, jobs


def odd_texts() -> list[str | None]:
    """Made-up texts that strain an encoder: repeats without breaks, any characters, special tokens."""
    pick = random.Random(5)
    return [
        None, "", " ", "a", "aaaa" * 5000, " \n\t " * 300, "I'll say we've done it, don't they'd?\r\n",
        "<|endoftext|>", "one<|endoftext|> two <|endoftext|><|endoftext|>", "<|endoftext", "\x00\x1c\x85\xa0　",
        "café naïve 日本語 \U0001f600\U0001f600 กำ", "�﻿", "࢏౜1 ₏",
        "".join(pick.choices("ab", k=3000)), "".join(pick.choices("the inaro", k=20_000)),
        "".join(pick.choices("=-_*#", k=3000)),
        "".join(chr(pick.choice([pick.randrange(1, 0x250), pick.randrange(0x250, 0xD800),
                                 pick.randrange(0xE000, 0x20000)])) for _ in range(5000))]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = Tokenizer.from_file(byte_pairs.default_vocabulary())
    texts = odd_texts()
    codec = byte_pairs.Codec(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    found = ids.select("doc_id", "ids", codec.decode(F.col("ids")).alias("back")).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.back == library.decode(expected, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_unknown_ids_and_broken_characters_decode(spark):
    codec = byte_pairs.Codec(spark)
    packed = [None, np.array([64, 4_000_000, 65], "<u4").tobytes(), np.array([0xA3 - 0x21], "<u4").tobytes()]
    rows = spark.createDataFrame([(bytearray(x) if x else None,) for x in packed], "ids binary")
    back = [r[0] for r in rows.select(codec.decode(F.col("ids"))).collect()]
    assert back[:2] == [None, "ab"] and "�" in back[2]


def test_other_kinds_of_vocabulary_are_refused(spark):
    other = os.path.join(os.path.dirname(byte_pairs.default_vocabulary()), "word_bpe_49k.json")
    with pytest.raises(ValueError):
        byte_pairs.Codec(spark, other)


def test_documents_table_and_empty_table(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert jobs.encoded_documents(spark, small_dir).count() == docs.count()
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert jobs.encoded_documents(spark, scratch).collect() == []
