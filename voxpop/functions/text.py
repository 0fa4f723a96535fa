"""Text cleaning, blank detection and tokenisation as Spark column expressions.

Everything here except ``html_unescape`` is a built-in JVM expression, so it
stays inside whole-stage code generation.  HTML character references follow
the HTML5 rules, which Spark has no built-in for; that one step runs Python's
standard-library decoder over Arrow batches, and only for values holding '&'.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's str.strip() white space: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
BLANK_PATTERN = (
    r"\A[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\z"
)

# A tag: '<', then anything but '>' and line feed, then '>'.
TAG_PATTERN = r"<[^>\n]*>"

# Word tokens: maximal runs of ASCII letters, digits and '_' after lower-casing.
TOKEN_PATTERN = r"[a-z0-9_]+"

# Sentence boundaries for entity sentiment: runs of '.', '!', '?' and line feed.
SENTENCE_PATTERN = r"[.!?\n]+"

# Tokens that flip the sign of the sentiment term right after them.
NEGATORS = ("no", "not", "nor", "never", "t")


@F.pandas_udf(T.StringType())
def _unescape_batch(values: pd.Series) -> pd.Series:
    needs = values.str.contains("&", regex=False, na=False)
    if not needs.any():
        return values
    out = values.copy()
    out[needs] = values[needs].map(html.unescape)
    return out


def html_unescape(text: Column) -> Column:
    """Decode named, decimal and hex character references once (HTML5 rules)."""
    return _unescape_batch(text)


def strip_tags(text: Column) -> Column:
    """Delete every '<...>' span holding no '>' and no line feed, left to right."""
    return F.regexp_replace(text, F.lit(TAG_PATTERN), F.lit(""))


def clean_display_text(text: Column) -> Column:
    """Display HTML to plain text: decode references first, then drop tags."""
    return strip_tags(html_unescape(text))


def is_scoreable(text: Column) -> Column:
    """True unless the text is NULL, empty or only white space."""
    return text.isNotNull() & ~text.rlike(BLANK_PATTERN)


def tokenize(text: Column) -> Column:
    """Lower-case ASCII word tokens in text order; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def sentence_tokens(text: Column) -> Column:
    """Tokens of each sentence, as an array of token arrays in text order."""
    return F.transform(F.split(text, SENTENCE_PATTERN), tokenize)


_STOP_WORDS: tuple[str, ...] | None = None


def default_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (loaded from the JVM once)."""
    global _STOP_WORDS
    if _STOP_WORDS is None:
        from pyspark.ml.feature import StopWordsRemover

        _STOP_WORDS = tuple(StopWordsRemover.loadDefaultStopWords("english"))
    return _STOP_WORDS


def remove_stop_words(tokens: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words, keeping the order and repeats of the other tokens."""
    words = list(stop_words if stop_words is not None else default_stop_words())
    return F.filter(tokens, lambda t: ~t.isin(words))
