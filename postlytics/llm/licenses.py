"""Licence notices and licence expressions in whole texts.

An Aho-Corasick automaton finds, in one pass over a text's words, all notice phrases and the
``SPDX-License-Identifier`` tag. What follows a tag is parsed as a licence expression (``OR``,
``AND``, ``WITH``, brackets) with the shunting-yard method and evaluated against a set of
acceptable licences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Phrases that name a licence family, and its label.
FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Longer or other phrases that name a licence more closely, with their SPDX identifier in lower case.
NOTICES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "the unlicense": "unlicense",
    "cc0 1 0": "cc0-1.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "cc by nc nd 4 0": "cc-by-nc-nd-4.0",
}
TAG = "spdx license identifier"
# Licences that allow reuse with at most attribution, by SPDX identifier in lower case.
PERMISSIVE = frozenset({
    "0bsd", "apache", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "cc-by", "cc-by-4.0",
    "cc0-1.0", "isc", "mit", "unlicense", "zlib"})

# Confidence by the strongest kind of evidence.
TAG_SCORE, NOTICE_SCORE, FAMILY_SCORE = 1.0, 0.9, 0.7

# A-Z read as a-z, and every other ASCII byte that is no letter or digit as a blank.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else
                  c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_TAG_LINE = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def parse_expression(line: str) -> list[str]:
    """The licence expression at the start of ``line`` in postfix order, in lower case.

    Reading stops where the expression can go no further (``MIT */``); an operator without a right
    side and brackets left open are dropped. Nothing readable gives an empty list.
    """
    output: list[str] = []
    operators: list[str] = []
    operand_next, at = True, 0
    while at < len(line):
        if line[at] in " \t":
            at += 1
            continue
        found = _TOKEN.match(line, at)
        if not found:
            break
        token = found[0].lower()
        if operand_next:
            if token in _BINDS or token == ")":
                break
            if token == "(":
                operators.append(token)
            else:
                output.append(token)
                operand_next = False
        elif token == ")":
            if "(" not in operators:
                break
            while operators[-1] != "(":
                output.append(operators.pop())
            operators.pop()
        elif token in _BINDS:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[token]:
                output.append(operators.pop())
            operators.append(token)
            operand_next = True
        else:
            break
        at = found.end()
    if operand_next:
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    return output + [x for x in reversed(operators) if x != "("]


def evaluate(postfix: list[str], accepts: Callable[[str], bool]) -> bool | None:
    """Whether the expression can be met with acceptable licences; None for an empty one.

    An exception (``WITH``) only widens what its licence allows, so the licence decides.
    """
    stack: list[bool] = []
    for token in postfix:
        if token in _BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if token == "or" else left and right if token == "and" else left)
        else:
            stack.append(accepts(token))
    return stack[-1] if stack else None


def _named(postfix: list[str]) -> list[str]:
    """Licences in an expression, without the exceptions."""
    names: list[str] = []
    for i, token in enumerate(postfix):
        if token not in _BINDS and postfix[i + 1:i + 2] != ["with"]:
            names.append(token)
    return names


_RESULT = (T.StructType()
           .add("n_words", T.LongType()).add("n_base", T.LongType())
           .add("first_word", T.LongType()).add("last_word", T.LongType())
           .add("base_labels", T.StringType()).add("labels", T.StringType())
           .add("permissive", T.BooleanType()).add("score", T.DoubleType()))


def scan_licenses(text: Column, families: Mapping[str, str] = FAMILIES,
                  notices: Mapping[str, str] = NOTICES,
                  accepted: frozenset[str] = PERMISSIVE) -> Column:
    """Licences named in each whole text, as a struct.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.
    ``n_words``; ``n_base``: places where the words of a ``families`` phrase stand consecutively;
    ``first_word``, ``last_word``: smallest and largest number of the word such a place begins at
    (from 0), null without one; ``base_labels``: labels of these phrases; ``labels``: these and the
    licences found by ``notices`` phrases and tags; both distinct, sorted and joined by commas;
    ``permissive``: whether all that was found can be used under ``accepted`` licences, null if
    nothing was; ``score``: confidence that the text states a licence, 0 to 1. A null text counts as
    empty: no words, no labels, score 0.
    """
    families, notices = dict(families), dict(notices)

    @F.arrow_udf(_RESULT)
    def scanned(texts: pa.Array) -> pa.Array:
        phrases = ahocorasick.Automaton()
        for phrase in {*families, *notices, TAG}:
            phrases.add_word(f" {phrase} ", phrase)
        phrases.make_automaton()
        return pa.array([_scan(x.as_py() or "", phrases, families, notices, accepted)
                         for x in texts], _ARROW)

    return scanned(text)


_ARROW = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()),
                    ("labels", pa.string()), ("permissive", pa.bool_()), ("score", pa.float64())])


def _scan(text: str, phrases: ahocorasick.Automaton, families: dict[str, str],
          notices: dict[str, str], accepted: frozenset[str]) -> dict:
    words = text.encode("utf-8", "replace").translate(_TO_WORDS).split()
    # One blank around every word, so that phrases match whole words only.
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    starts, base, labels, verdicts = [], set(), set(), []
    score, tagged, counted, number = 0.0, False, 0, 0
    places = sorted((end - len(phrase) - 1, phrase) for end, phrase in phrases.iter(line))
    for at, phrase in places:
        if phrase == TAG:
            tagged = True
        if phrase in families:
            number += line.count(" ", counted, at)
            counted = at
            starts.append(number)
            base.add(families[phrase])
            score = max(score, FAMILY_SCORE)
        if phrase in notices:
            labels.add(notices[phrase])
            score = max(score, NOTICE_SCORE)
    verdicts = [name in accepted for name in labels]
    # A family phrase that no closer notice explains decides by itself.
    verdicts += [name in accepted for name in base if not any(x.startswith(name) for x in labels)]
    if tagged:
        for found in _TAG_LINE.finditer(text):
            expression = parse_expression(found[1])
            if expression:
                labels.update(_named(expression))
                verdicts.append(bool(evaluate(expression, accepted.__contains__)))
                score = TAG_SCORE
    return {"n_words": len(words), "n_base": len(starts),
            "first_word": starts[0] if starts else None, "last_word": starts[-1] if starts else None,
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)),
            "permissive": all(verdicts) if verdicts else None, "score": score}
