"""Video ids from watch URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The query: text after the first '?' that precedes any '#', up to the next '#'.
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"
# The first 'v=value' pair with a non-empty value.
VIDEO_PARAM_PATTERN = r"(?:^|&)v=([^&]+)"


def video_id_from_url(url: Column) -> Column:
    """First non-empty ``v`` query parameter, percent-decoded; NULL when absent.

    A value whose decoding fails is kept as written.  Short links and embed
    paths carry no ``v`` parameter and give NULL.
    """
    query = F.regexp_extract(url, QUERY_PATTERN, 1)
    raw = F.nullif(F.regexp_extract(query, VIDEO_PARAM_PATTERN, 1), F.lit(""))
    decoded = F.try_url_decode(raw)
    # Escapes that are not valid UTF-8 decode to U+FFFD instead of failing; any
    # replacement character the raw value did not spell out means decoding failed.
    asked = _occurrences(raw, "\ufffd") + _occurrences(F.upper(raw), "%EF%BF%BD")
    failed = decoded.isNull() | (_occurrences(decoded, "\ufffd") > asked)
    return F.when(url.rlike(QUERY_PATTERN), F.when(failed, raw).otherwise(decoded))


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / F.lit(len(needle))
