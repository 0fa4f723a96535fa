"""Audience, polling and search jobs against expected-result SQL and hand-built rows."""

import datetime as dt
import json
import os
from collections import Counter

import duckdb
import pytest

from voxpop.operators import audience, polling
from voxpop.plans import audience as jobs
from voxpop.plans.enrichment import enrichment_backfill, entity_backfill


def norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def stored(spark, medium, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("audience"))
    enrichment_backfill(spark, medium).write.parquet(folder + "/comments")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW comments AS SELECT * FROM read_parquet('{folder}/comments/*.parquet')")
    for name in ("thread_pages", "seen_comments", "relay_events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(medium, name)}.parquet')")
    return con


@pytest.mark.parametrize("name,columns", [
    ("shared_audience", None), ("sentiment_turning_points", None), ("lost_comments", ("id", "seen_at", "relayed"))])
def test_jobs_match_sql(spark, medium, stored, name, columns):
    got = jobs.lost_comment_recovery(spark, medium) if name == "lost_comments" else getattr(jobs, name)(spark, medium)
    got = got.select(*columns) if columns else got
    expected = stored.execute(getattr(jobs, name.upper() + "_SQL")).fetchall()
    assert expected and Counter(tuple(map(norm, r)) for r in got.collect()) == Counter(tuple(map(norm, r)) for r in expected)


def test_next_page_follows_the_last_page(spark):
    # Made-up crawls: one video for each state.
    t = dt.datetime(2026, 3, 1)
    item = lambda i: {"id": i, "snippet": {"topLevelComment": {"snippet": {
        "authorDisplayName": "@a", "textDisplay": "x", "publishedAt": "p", "updatedAt": None, "likeCount": 1}}}}
    from voxpop.schemas import THREAD_PAGE
    page = lambda n, v, token, following, items: (n, v, t + dt.timedelta(minutes=n), token, following, items)
    pages = spark.createDataFrame([
        page(1, "retry", None, "n1", [item("a")]), page(2, "retry", "n1", None, None), page(3, "wait", None, None, []),
        page(4, "continue", None, "n4", [item("a"), item(None)]), page(5, "restart", None, "n5", [item("b")]),
        page(6, "restart", None, "n6", [item("c"), item("b")]), page(7, "unwatched", None, None, [])], THREAD_PAGE)
    registry = spark.createDataFrame([(v, t) for v in ("retry", "wait", "continue", "restart", "start")], "video_id string, first_requested_at timestamp")
    got = {r.video_id: (r.state, r.page_token, (r.due_at - t).total_seconds()) for r in polling.next_page_requests(registry, pages).collect()}
    assert got == {"retry": ("retry", "n1", 720), "wait": ("wait", None, 210), "continue": ("continue", "n4", 270),
                   "restart": ("restart", None, 390), "start": ("start", None, 60)}


def test_contested_comments_count_sides(spark):
    rows = [("v", "p", "@a", 0.5, "positive", "positive"), ("v", "p", "@a", -0.9, "very negative", "positive"), ("v", "p", "@b", 0.0, "neutral", "positive"),
            ("v", "p", None, None, None, "positive"), ("v", "q", "@c", -0.5, "negative", None)]
    replies = spark.createDataFrame(rows, "video_id string, parent_id string, author string, sentiment_score double, sentiment_label string, parent_label string")
    got = {r.parent_id: tuple(r)[2:] for r in audience.contested_comments(replies).collect()}
    assert got["p"][:3] == (4, 2, "positive") and got["p"][4:] == (1, 1, 0.5) and abs(got["p"][3] + 0.4 / 3) < 1e-12
    assert got["q"] == (1, 1, None, -0.5, 0, 0, None)


def test_replies_and_reports_keep_their_rows(spark, medium):
    replies = jobs.reply_sentiment(spark, medium).collect()
    assert len(replies) == len({r.id for r in replies}) > 0
    assert all(r.difference is None or abs(r.difference - (r.sentiment_score - r.parent_score)) < 1e-12 for r in replies)
    report = {r.video_id: r for r in jobs.video_opinion_report(spark, medium).collect()}
    comments = Counter(r.video_id for r in enrichment_backfill(spark, medium).select("video_id").collect())
    assert report and all(r.comments == comments[v] for v, r in report.items())


def test_search_documents_read_back(spark, small):
    documents = jobs.search_index_documents(spark, small).collect()
    assert len({(d["index"], d.doc_id) for d in documents}) == len(documents)
    assert Counter(d["index"] for d in documents) == {"comments": enrichment_backfill(spark, small).count(), "entities": entity_backfill(spark, small).count()}
    rows = {r.id: r for r in enrichment_backfill(spark, small).collect()}
    for d in documents:
        if d["index"] == "comments":
            read, row = json.loads(d.document), rows[d.doc_id]
            assert set(read) == set(row.asDict()) and read["text"] == row.text and read["joy"] == row.joy and read["filtered_tokens"] == row.filtered_tokens
            assert read["timestamp"].endswith("Z") and len(read["timestamp"]) == 27


def test_audiences_are_compared_without_a_row_for_every_pair(spark):
    # Made-up comments: one author writes under all 1,500 videos, others under a few.
    rows = [(f"v{v}", "everywhere") for v in range(1500)] + [(f"v{v}", f"a{v // n}-{n}") for v in range(1500) for n in (2, 3, 7)]
    comments = spark.createDataFrame(rows, "video_id string, author string")
    got = audience.shared_audience(comments, k=3, audience_per_block=1_000).collect()

    audiences = {}
    for video, author in rows:
        audiences.setdefault(video, set()).add(author)
    for video in ("v0", "v700", "v1499"):
        overlaps = {o: len(audiences[video] & a) / len(audiences[video] | a) for o, a in audiences.items() if o != video}
        best = sorted(overlaps, key=lambda o: (-overlaps[o], o))[:3]
        assert [(r.other_video_id, r.overlap) for r in sorted(got, key=lambda r: r.rank) if r.video_id == video] == [(o, overlaps[o]) for o in best]
    assert len(got) == 4500
