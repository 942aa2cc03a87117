"""JSON codecs for post messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.schemas import RAW_MESSAGE_JSON


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(value: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object; false for null, empty,
    malformed or truncated text, arrays and scalars."""
    v = _col(value)
    # Each test alone stops reading once its own bracket is closed, so text that closes one of them early
    # still fails the other.
    one_element = F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1
    one_value = F.json_object_keys(F.concat(F.lit('{"v":'), v, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(v.rlike(r"^[ \t\r\n]*\{") & one_element & one_value, F.lit(False))


def decode_post_json(value: Column | str) -> Column:
    """Struct of typed post fields parsed from a raw message text.

    Fields are read by name and unknown fields are ignored. A counter that is not a JSON
    integer or a ``verified`` that is not a JSON boolean is null while the rest is kept.
    ``hashtags`` keeps its JSON type; :func:`string_array` turns it into an array.
    """
    return F.from_json(_col(value), RAW_MESSAGE_JSON)


def string_array(raw: Column | str) -> Column:
    """The array of a variant value when it is an array of strings, else null."""
    r = _col(raw)
    # An empty array has elements of no type, as has one of nulls.
    is_array = F.schema_of_variant(r).isin("ARRAY<STRING>", "ARRAY<VOID>")
    strings = F.when(is_array, F.try_variant_get(r, "$", "array<string>"))
    return F.when(F.forall(strings, lambda x: x.isNotNull()), strings)
