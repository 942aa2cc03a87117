"""Text rules: the six-word sentiment lexicon and hashtag extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment lexicon: a post is positive when any space-separated, lower-cased token is one of
# these words, else negative when any token is one of the negative words, else neutral.
POSITIVE_WORDS = ("good", "great", "awesome")
NEGATIVE_WORDS = ("bad", "awful", "terrible")

# A hashtag: '#' at the start of the text or after white space, then the longest run of
# letters, digits (any script) or underscores.
HASHTAG_PATTERN = r"(?:^|\s)#([\p{L}\p{N}_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-cased text split on the single space character only.

    Tabs, newlines and punctuation stay inside tokens; repeated spaces give empty tokens.
    """
    return F.split(F.lower(_col(text)), " ", -1)


def sentiment_label(text: Column | str,
                    positive: Sequence[str] = POSITIVE_WORDS,
                    negative: Sequence[str] = NEGATIVE_WORDS) -> Column:
    """'positive', 'negative' or 'neutral' by the lexicon rule; positive wins; null is neutral."""
    toks = tokens(text)
    pos = F.array(*[F.lit(w.lower()) for w in positive])
    neg = F.array(*[F.lit(w.lower()) for w in negative])
    return (F.when(F.arrays_overlap(toks, pos), F.lit("positive"))
            .when(F.arrays_overlap(toks, neg), F.lit("negative"))
            .otherwise(F.lit("neutral")))


def sentiment_score(label: Column | str) -> Column:
    """1.0 for positive, -1.0 for negative, 0.0 for anything else."""
    lab = _col(label)
    return (F.when(lab == "positive", F.lit(1.0))
            .when(lab == "negative", F.lit(-1.0))
            .otherwise(F.lit(0.0)))


def extract_hashtags(text: Column | str) -> Column:
    """Lower-cased tags in order of appearance, repeats kept; null text gives an empty array."""
    found = F.regexp_extract_all(F.lower(_col(text)), F.lit(HASHTAG_PATTERN), 1)
    return F.coalesce(found, F.array().cast("array<string>"))
