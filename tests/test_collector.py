"""Collector operators over small hand-built thread pages."""

import datetime as dt
import random

from pyspark.sql import Row

from voxpop.operators import collector
from voxpop.operators.chains import page_chain_walk
from voxpop.operators.poller import missed_by_poller
from voxpop.schemas import THREAD_PAGE

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def item(cid, author="@a", text="hi", published="2026-01-01T00:00:00Z", likes=0, video="v1"):
    """A made-up comment thread for the tests."""
    snippet = Row(authorDisplayName=author, textDisplay=text, publishedAt=published, updatedAt=published,
                  likeCount=likes)
    return Row(id=cid, snippet=Row(videoId=video, totalReplyCount=0, topLevelComment=Row(snippet=snippet)))


def pages_df(spark, pages):
    rows = [(pid, vid, T0 + dt.timedelta(minutes=m), tok, nxt, items) for pid, vid, m, tok, nxt, items in pages]
    return spark.createDataFrame(rows, THREAD_PAGE)


def test_new_comments_keep_every_new_item(spark):
    # 35 new comments ahead of 25 seen ones on two pages, newest first.
    new = [item(f"n{i:02d}") for i in range(35)]
    old = [item(f"o{i:02d}") for i in range(25)]
    all_items = new + old
    pages = pages_df(spark, [(1, "v1", 0, None, "t1", all_items[:30]), (2, "v1", 1, "t1", None, all_items[30:])])
    seen = spark.createDataFrame([(f"o{i:02d}", "v1", T0) for i in range(25)] * 2,
                                 "comment_id string, video_id string, seen_at timestamp")
    got = collector.new_comments_only(collector.comment_flatten(pages), seen)
    assert sorted(r.id for r in got.collect()) == sorted(f"n{i:02d}" for i in range(35))


def test_required_fields_and_flatten(spark):
    bad_author = item("b", author=None)
    no_snippet = Row(id="c", snippet=None)
    pages = pages_df(spark, [(1, "v1", 0, None, None, [item("a"), bad_author, no_snippet, item(None, text=None)]),
                             (2, "v1", 1, None, None, None), (3, "v1", 2, None, None, [])])
    split = {r.position: (r.accepted, r.reason) for r in collector.required_field_split(pages).collect()}
    assert split == {0: (True, None), 1: (False, "authorDisplayName"),
                     2: (False, "authorDisplayName,textDisplay,publishedAt,likeCount"),
                     3: (False, "id,textDisplay")}
    flat = collector.comment_flatten(pages).collect()
    assert [(r.id, r.type, r.video_id) for r in flat] == [("a", "comment", "v1")]


def test_first_sighting_and_like_growth(spark):
    pages = pages_df(spark, [
        (5, "v1", 10, None, None, [item("x", likes=3, text="later")]),
        (4, "v1", 0, None, None, [item("x", likes=1, text="first &amp; <b>best</b>")]),
        (6, "v1", 10, None, None, [item("x", likes=9)]),
    ])
    seen = spark.createDataFrame([], "comment_id string, video_id string, seen_at timestamp")
    out = collector.collect_new_comments(pages, seen).collect()
    assert [(r.id, r.text, r.like_count) for r in out] == [("x", "first & best", 1)]
    growth = collector.like_growth(pages).collect()[0]
    assert (growth.fetches, growth.first_likes, growth.last_likes, growth.gained) == (3, 1, 9, 8)


def test_latest_comments_oldest_first(spark):
    items = [item(f"c{i}", published=f"2026-01-{i + 1:02d}T00:00:00Z") for i in range(5)]
    pages = pages_df(spark, [(1, "v1", 0, None, None, items)])
    got = [(r.position, r.id) for r in collector.latest_comments(pages, 3).orderBy("position").collect()]
    assert got == [(1, "c2"), (2, "c3"), (3, "c4")]


def test_running_count(spark):
    pages = pages_df(spark, [
        (1, "v1", 0, None, "t", [item("a"), item("b")]),
        (2, "v1", 60 * 30, "t", None, [item("b"), item("c"), item("s")]),
        (3, "v1", 60 * 50, None, None, None),
        (4, "v2", 5, None, None, [item("a", video="v2")]),
    ])
    seen = spark.createDataFrame([("s", None, T0)], "comment_id string, video_id string, seen_at timestamp")
    got = {r.page_id: (r.new_comments, r.running_total)
           for r in collector.ingest_running_count(pages, seen).collect()}
    assert got == {1: (2, 2), 2: (1, 3), 3: (0, 3), 4: (1, 1)}


def test_seen_set_update(spark):
    pages = pages_df(spark, [(1, "v1", 0, None, None, [item("a"), item("b")])])
    seen = spark.createDataFrame([("a", None, T0 - dt.timedelta(days=1)), ("z", "v9", T0)] * 2,
                                 "comment_id string, video_id string, seen_at timestamp")
    got = {r.comment_id: (r.seen_at, r.video_id) for r in collector.seen_set_update(seen, pages).collect()}
    assert got == {"a": (T0 - dt.timedelta(days=1), "v1"), "b": (T0, "v1"), "z": (T0, "v9")}


def test_page_chains(spark):
    pages = pages_df(spark, [
        (1, "v1", 0, None, "a", []), (2, "v1", 1, "a", "b", []), (3, "v1", 2, "b", "c", []),
        (9, "v1", 3, "b", "c", []), (4, "v1", 4, "c", None, []),
        (5, "v1", 5, "zz", "d", []), (6, "v1", 6, "d", None, []),
        (7, "v2", 7, "a", None, []),
    ])
    got = {r.page_id: (r.root_page_id, r.depth) for r in page_chain_walk(pages).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 9: (1, 2), 4: (1, 3), 5: (None, None),
                   6: (None, None), 7: (None, None)}


def test_poller_replay_misses_partly_new_page(spark):
    # Poll 1 sees a..c.  Poll 2 walks c first, finds it seen and stops, so d and e are not sent.
    # Poll 3 walks e (new, sent), passes the rejected g and the id-less item, then sends f.
    pages = pages_df(spark, [
        (1, "v1", 0, None, None, [item("c"), item("b"), item("a")]),
        (2, "v1", 1, None, None, [item("e"), item("d"), item("c")]),
        (3, "v1", 2, None, None, [item("f"), item(None), item("g", author=None), item("e")]),
    ])
    got = sorted((r.id, r.first_fetched_at) for r in missed_by_poller(pages).collect())
    assert got == [("d", T0 + dt.timedelta(minutes=1))]


def plain_replay(pages):
    """The poller page by page: ids it never sends, with the minute they were first fetched."""
    seen, first = {}, {}
    for _, video, minute, _, _, items in sorted(pages, key=lambda p: (p[2], p[0])):
        walking, sent = True, seen.setdefault(video, set())
        for it in reversed(items):
            accepted = it.id is not None and it.snippet.topLevelComment.snippet.authorDisplayName is not None
            if accepted:
                first.setdefault((video, it.id), T0 + dt.timedelta(minutes=minute))
            walking = walking and it.id not in sent
            if walking and accepted:
                sent.add(it.id)
    return {(video, cid, at) for (video, cid), at in first.items() if cid not in seen[video]}


def test_poller_replay_on_random_pages(spark):
    # Made-up pages that overlap a lot, with repeats on one page, rejected items, missing ids and equal fetch times.
    rng = random.Random(5)
    pages = []
    for pid in rng.sample(range(1000), 240):
        start = rng.randrange(40)
        items = [item(rng.choice([f"c{start + i}", f"c{start + i}", f"c{rng.randrange(60)}", None]), author=rng.choice(["@a", "@a", "@a", None]))
                 for i in range(rng.randrange(9))]
        pages.append((pid, rng.choice(["v1", "v1", "v2", "V2"]), rng.randrange(100), None, None, items))
    want = plain_replay(pages)
    assert want and {tuple(r) for r in missed_by_poller(pages_df(spark, pages)).collect()} == want
