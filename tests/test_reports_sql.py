"""Reports compared with expected-result SQL over the stored tables, and approximate reports checked
against their stated error bounds."""

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from voxpop.plans import reports
from voxpop.plans.enrichment import enrichment_backfill, entity_backfill

CASES = {
    "sentiment_summary": (reports.sentiment_summary, reports.SENTIMENT_SUMMARY_SQL),
    "daily_sentiment_trend": (reports.daily_sentiment_trend, reports.DAILY_SENTIMENT_TREND_SQL),
    "sentiment_over_time": (reports.sentiment_over_time, reports.SENTIMENT_OVER_TIME_SQL),
    "entity_rollup": (reports.entity_rollup, reports.ENTITY_ROLLUP_SQL),
    "top_terms": (reports.top_terms, reports.TOP_TERMS_SQL),
    "most_liked_comments": (reports.most_liked_comments, reports.MOST_LIKED_COMMENTS_SQL),
    "author_leaderboard": (reports.author_leaderboard, reports.AUTHOR_LEADERBOARD_SQL),
    "emotion_over_time": (reports.emotion_over_time, reports.EMOTION_OVER_TIME_SQL),
    "entity_trend": (reports.entity_trend, reports.ENTITY_TREND_SQL),
    "entity_cooccurrence": (reports.entity_cooccurrence, reports.ENTITY_COOCCURRENCE_SQL),
}


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    return value


@pytest.fixture(scope="module")
def stored(spark, medium):
    scratch = tempfile.mkdtemp(prefix="voxpop-test-")
    comments, entities = f"{scratch}/comments", f"{scratch}/entities"
    enrichment_backfill(spark, medium).write.parquet(comments)
    entity_backfill(spark, medium).write.parquet(entities)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW comments AS SELECT * FROM read_parquet('{comments}/*.parquet')")
    con.execute(f"CREATE VIEW entities AS SELECT * FROM read_parquet('{entities}/*.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_oracle(spark, medium, stored, name):
    job, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in row) for row in job(spark, medium).collect())
    expected = Counter(tuple(_norm(v) for v in row) for row in stored.execute(sql).fetchall())
    assert got == expected


def _rank_ok(values, q, returned):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == returned]
    return bool(positions) and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_quantiles_within_bounds(spark, medium):
    likes = defaultdict(list)
    for r in enrichment_backfill(spark, medium).select("video_id", "like_count").collect():
        if r.like_count is not None:
            likes[r.video_id].append(r.like_count)
    for r in reports.approx_like_quantiles(spark, medium).collect():
        values = likes[r.video_id]
        assert r.comments == len(values)
        for q, got in ((0.5, r.p50_likes), (0.9, r.p90_likes), (0.99, r.p99_likes)):
            assert _rank_ok(values, q, got)


def test_approx_distinct_authors_within_five_percent(spark, medium):
    authors = defaultdict(set)
    counts = Counter()
    for r in enrichment_backfill(spark, medium).select("video_id", "author").collect():
        counts[r.video_id] += 1
        if r.author is not None:
            authors[r.video_id].add(r.author)
    for r in reports.approx_distinct_authors(spark, medium).collect():
        exact = len(authors[r.video_id])
        assert r.comments == counts[r.video_id]
        assert abs(r.authors_estimate - exact) <= 0.05 * exact


def test_approx_top_terms_bounds(spark, medium):
    counts = Counter()
    for r in enrichment_backfill(spark, medium).select("filtered_tokens").collect():
        counts.update(r.filtered_tokens or [])
    total = sum(counts.values())
    got = {r.term: r.estimated_count for r in reports.approx_top_terms(spark, medium).collect()}
    for term, n in counts.items():
        if n >= 0.005 * total:
            assert term in got
    for term, estimate in got.items():
        assert counts[term] >= 0.004 * total and abs(estimate - counts[term]) <= 0.001 * total
