"""Column expressions. Every function here returns a ``Column`` built from Spark built-ins,
so it stays inside whole-stage code generation."""

from postlytics.functions.text import (
    NEGATIVE_WORDS, POSITIVE_WORDS, extract_hashtags, sentiment_label, sentiment_score)
from postlytics.functions.times import (
    hour_axis_label, hour_label, listing_time_label, month_of, parse_post_time)
from postlytics.functions.json import (
    decode_post_json, is_json_object, string_array)

__all__ = [
    "NEGATIVE_WORDS", "POSITIVE_WORDS", "extract_hashtags", "sentiment_label", "sentiment_score",
    "hour_axis_label", "hour_label", "listing_time_label", "month_of", "parse_post_time",
     "decode_post_json", "is_json_object", "string_array",
]
