"""Column functions for text, URLs and labels, checked against Python's standard library."""

import html
import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxpop.functions.labels import sentiment_label
from voxpop.functions.text import (clean_display_text, default_stop_words, html_unescape, is_scoreable,
                                   remove_stop_words, strip_tags, tokenize)
from voxpop.functions.urls import video_id_from_url
from voxpop.operators.views import published_instant


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[1] for r in sorted(df.select("i", fn(F.col("v"))).collect())]


def test_unescape_cases(spark):
    values = ["&amp;lt;", "it&#39;s", "&apos;", "&#128;", "&bogus;", "a &amp b", "&#x41;", "<br>", None]
    assert _apply(spark, values, html_unescape) == ["&lt;", "it's", "'", "€", "&bogus;", "a & b", "A", "<br>", None]


def test_strip_tags_cases(spark):
    values = ["a<br>b", "x<>y", "I <3 it", "<a<b>c>", "a<b\rc>d", "a<b\nc>d"]
    assert _apply(spark, values, strip_tags) == ["ab", "xy", "I <3 it", "c>", "ad", "a<b\nc>d"]


def test_unescape_comes_before_tags(spark):
    assert _apply(spark, ["x &lt;y&gt; z", "a<b>b"], clean_display_text) == ["x  z", "ab"]


def _python_tags(text):
    return re.sub(r"<[^>\n]*>", "", text)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab<>&;#3\n\r x9", max_size=12), min_size=1, max_size=8))
def test_clean_matches_stdlib(spark, texts):
    got = _apply(spark, texts, clean_display_text)
    assert got == [_python_tags(html.unescape(t)) for t in texts]


def test_blank_guard(spark):
    values = [None, "", "\t", " ", "  ", "　 \x1c", "ok", ".", "​"]
    assert _apply(spark, values, is_scoreable) == [False, False, False, False, False, False, True, True, True]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\x1c\x1f\x85\xa0   　​ab", max_size=6),
                min_size=1, max_size=8))
def test_blank_guard_matches_strip(spark, texts):
    assert _apply(spark, texts, is_scoreable) == [t.strip() != "" for t in texts]


def test_tokenize_cases(spark):
    values = ["café très bon", "😮🤔", "I don't LOVE this_video, it's 10/10!!", None]
    assert _apply(spark, values, tokenize) == [
        ["caf", "tr", "s", "bon"], [], ["i", "don", "t", "love", "this_video", "it", "s", "10", "10"], None]


def test_stop_words(spark):
    words = default_stop_words()
    assert len(words) == 181 and {"no", "not", "nor", "i", "the", "don", "s", "t"} <= set(words)
    assert "won" not in words
    values = ["I don't LOVE this_video, it's 10/10!!", "The the cat CAT cat", "You won't believe it", None]
    got = _apply(spark, values, lambda c: remove_stop_words(tokenize(c)))
    assert got == [["love", "this_video", "10", "10"], ["cat", "cat", "cat"], ["won", "believe"], None]


def test_stop_words_match_spark_ml(spark, medium):
    from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").limit(300)
    ml = StopWordsRemover(inputCol="t", outputCol="f").transform(
        RegexTokenizer(inputCol="text", outputCol="t", pattern="\\W").transform(docs))
    ours = docs.select("doc_id", remove_stop_words(tokenize(F.col("text"))).alias("f"))
    expected = {r.doc_id: [w for w in r.f if w] for r in ml.collect()}
    got = {r.doc_id: r.f for r in ours.collect()}
    assert sum(1 for k in expected if expected[k] == got[k]) >= 0.99 * len(expected)


def test_video_id_cases(spark):
    values = ["https://x.example/watch?v=abc&t=1", "?t=1&v=a&v=b", "?v=&v=b", "?v=a%2Db+c", "?v=a%zz",
              "https://x.example/watch", "?v=", "?xv=1", "#x?v=1", "https://short.example/abc", None,
              "https://x.example/watch?v=abc#comments", "?v=%E2%82%AC", "?v=%FF", "?v=a%C3+b",
              "?v=%EF%BF%BD", "?v=\ufffd%FF"]
    assert _apply(spark, values, video_id_from_url) == [
        "abc", "a", "b", "a-b c", "a%zz", None, None, None, None, None, None, "abc", "€", "%FF", "a%C3+b",
        "\ufffd", "\ufffd%FF"]


def _python_video_id(url):
    query = url.split("#", 1)[0]
    if "?" not in query:
        return None
    query = query.split("?", 1)[1]
    for pair in query.split("&"):
        name, sep, value = pair.partition("=")
        if sep and name == "v" and value:
            try:
                return urllib.parse.unquote_plus(value, errors="strict")
            except UnicodeDecodeError:
                return value
    return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="v=&?#ab%2DFC3+x", max_size=14), min_size=1, max_size=8))
def test_video_id_matches_python(spark, urls):
    got = _apply(spark, urls, video_id_from_url)
    assert got == [_python_video_id(u) for u in urls]


def test_sentiment_label_boundaries(spark):
    values = [0.61, 0.6, 0.21, 0.2, -0.2, -0.21, -0.6, -0.61, float("nan"), None]
    got = _apply(spark, values, sentiment_label, "double")
    assert got == ["very positive", "positive", "positive", "neutral", "neutral", "negative", "negative",
                   "very negative", None, None]


def test_published_instant(spark):
    values = ["2026-03-04T12:00:00Z", "2026-03-04T12:00:00.5+02:00", "2026-03-04", "2026-03-04 12:00:00",
              "2026-13-04T12:00:00Z", None]
    got = _apply(spark, values, lambda c: F.date_format(published_instant(c), "yyyy-MM-dd HH:mm:ss.S"))
    assert got == ["2026-03-04 12:00:00.0", "2026-03-04 10:00:00.5", "2026-03-04 00:00:00.0", None, None, None]
