"""The paged reader: whole crawls, unique page ids, patience, and visible failure."""

import pytest

from voxpop.sources import paged


def service(pages_by_video, fail_first=0):
    """A made-up page service; the token is the next page's number, and each task's first calls fail."""
    def factory():
        calls = [0]

        def fetch(video_id, token):
            calls[0] += 1
            if calls[0] <= fail_first:
                raise ConnectionError("busy")
            at = int(token or 0)
            more = str(at + 1) if at + 1 < pages_by_video[video_id] else None
            return {"items": [{"id": f"{video_id}-{at}"}], "nextPageToken": "0" if video_id == "loop" and more is None else more}
        return fetch
    return factory


def test_every_page_of_every_video(spark):
    sizes = {f"v{i}": i % 7 + 1 for i in range(40)} | {"long": 500, "loop": 3}
    videos = spark.createDataFrame([(v,) for v in [*sizes, "v1", None]], "video_id string")
    rows = paged.read_comment_pages(videos, service(sizes, fail_first=2), pause_seconds=0.01).collect()
    got = {v: sorted(int(r["items"][0]["id"].split("-")[1]) for r in rows if r.video_id == v) for v in sizes}
    # the looping video sends its first token again as "0", which is new once
    assert {v: g for v, g in got.items() if v != "loop"} == {v: list(range(n)) for v, n in sizes.items() if v != "loop"}
    assert set(got["loop"]) == {0, 1, 2}
    assert len({r.page_id for r in rows}) == len(rows)


def test_a_page_that_keeps_failing_fails_the_job(spark):
    videos = spark.createDataFrame([("v",)], "video_id string")
    with pytest.raises(Exception, match="busy"):
        paged.read_comment_pages(videos, service({"v": 1}, fail_first=99), attempts=2, pause_seconds=0.01).collect()


def test_videos_are_crawled_by_many_tasks(spark):
    videos = spark.createDataFrame([(f"v{i}",) for i in range(40)], "video_id string")
    # A made-up service: every video has one empty page.
    pages = paged.read_comment_pages(videos, lambda: lambda video_id, token: {"items": []})
    assert len({r.page_id >> (paged.VIDEO_BITS + paged.DEPTH_BITS) for r in pages.collect()}) > 4
