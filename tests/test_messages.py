"""JSON message decoding, reject reasons and encode/decode round trips."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from postlytics.operators import messages as msg
from postlytics.plans.common import table

NOW = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)

# Made-up message values for the test, including malformed ones.
VALUES = [
    '{"id":"1","text":"good","user":{"id":"u1","username":"a"},"extra":5}',
    "{oops",
    '{"id":"3","retweet_count":"x","text":"b","user":{"id":"u"}}',
    "{}", "", None, "[1,2]", "null",
    '{"id":"7","text":"t","user":{"id":"u","verified":"true"},"hashtags":[1,"a"]}',
    '{"id":"8","text":"t","user":{"id":"u","verified":true},"hashtags":["x","y"],'
    '"lang":null,"created_at":"2024-3-4 2:10:2"}',
    '{"id":"9","text":"t","user":{"id":"u"}} trailing',
    '{"text":"no id","user":{"id":"u"}}',
    '{"id":"11","user":{"id":"u"}}',
    '{"id":"12","text":"no user"}',
]


def _messages(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)],
                                 "msg_offset bigint, value string")


def test_decode_edge_cases(spark):
    rows = {r["msg_offset"]: r for r in msg.decode_messages(_messages(spark)).collect()}
    assert not rows[0]["corrupt"] and rows[0]["user_id"] == "u1"
    for off in (1, 4, 5, 6, 7, 10):
        assert rows[off]["corrupt"], VALUES[off]
        assert rows[off]["id"] is None
    assert not rows[2]["corrupt"] and rows[2]["id"] == "3" and rows[2]["retweet_count"] is None
    assert not rows[3]["corrupt"] and rows[3]["id"] is None
    assert rows[8]["verified"] is None and rows[8]["hashtags"] is None
    assert rows[9]["verified"] is True and rows[9]["hashtags"] == ["x", "y"]


def test_reject_reasons(spark):
    got = {r["msg_offset"]: r["reason"]
           for r in msg.quarantine_messages(_messages(spark)).collect()}
    assert got[1] == "corrupt" and got[3] == "missing_id" and got[11] == "missing_id"
    assert got[12] == "missing_text" and got[13] == "missing_user"
    assert 0 not in got and 9 not in got


def test_flatten_defaults(spark):
    flat = {r["id"]: r for r in
            msg.flatten_messages(msg.accepted_messages(_messages(spark)), NOW).collect()}
    r = flat["8"]
    assert r["lang"] == "und" and r["created_at"] == dt.datetime(2024, 3, 4, 2, 10, 2)
    assert r["month"] == "2024-03" and not r["time_fallback"]
    assert flat["1"]["time_fallback"] and flat["1"]["month"] == "2024-08"
    assert flat["1"]["retweet_count"] == 0 and flat["7"]["hashtags"] == []


def test_outcome_shares_sum_to_one(spark):
    rows = msg.message_outcomes(_messages(spark)).collect()
    assert sum(r["messages"] for r in rows) == len(VALUES)
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9


def test_only_one_object_and_only_arrays_of_strings(spark):
    # Deliberately corrupted messages, made up for the test.
    values = ['{"id":"1"}{"id":"2"}', '{"id":"1"} x}', '{"id":"1","hashtags":"[\\"a\\"]"}',
              '{"id":"1","hashtags":["a","b"]}', '{"id":"1","hashtags":[]}',
              '{"id":"1","hashtags":["a",null]}', '{"id":"1","hashtags":[1]}',
              '{"id":"1"}] junk', '{"id":"1"}] [{"id":"2"}', '{"id":"1"}} {"b":{}', '{"id":"1"},"v":{"a":2}']
    rows = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    found = [(r["corrupt"], r["hashtags"]) for r in msg.decode_messages(rows).orderBy("msg_offset").collect()]
    assert found == [(True, None), (True, None), (False, None), (False, ["a", "b"]), (False, []),
                     (False, None), (False, None)] + [(True, None)] * 4
