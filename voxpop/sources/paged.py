"""The paged comment service as a distributed reader: many videos in parallel.

Each task takes a share of the watch list and, per video, asks a page
fetcher for the newest 30 comment threads, then follows next-page tokens
until the last page.  The fetcher is built once per task from a factory, so
the live API client (or any other page source) plugs in unchanged.  Pages go
out as they arrive, so a long crawl needs no more memory than a short one.  A
page that fails is asked for again after a growing pause; one that keeps
failing fails the task, so no page is ever left out unnoticed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.schemas import THREAD_PAGE

PAGE_SIZE = 30
#: Bits of a page id that count a task's videos and a video's pages; the task's number stands before them.
VIDEO_BITS, DEPTH_BITS = 21, 20

# fetch(video_id, page_token) -> {"items": [...], "nextPageToken": str | None}
PageFetcher = Callable[[str, "str | None"], dict]


def fetch_patiently(fetch: PageFetcher, video_id: str, token: str | None, attempts: int, pause_seconds: float) -> dict:
    """One page, asked for up to ``attempts`` times; the last failure is raised."""
    for attempt in range(1, attempts + 1):
        try:
            return fetch(video_id, token)
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(pause_seconds * 2 ** (attempt - 1))
    raise ValueError("attempts must be 1 or more")


def read_comment_pages(videos: DataFrame, fetcher_factory: Callable[[], PageFetcher], *, attempts: int = 8,
                       pause_seconds: float = 5.0) -> DataFrame:
    """Pages of every video in ``videos.video_id``, newest first, following page tokens to the end.

    Output rows have the stored thread-page schema.  A page id is made of the
    task's number, the video's place in the task and the page's depth, so no two
    pages share one, and a task that runs again gives its pages the same ids.  A
    crawl ends at a page without a next token, or whose token was sent before.
    """
    names = [f.name for f in THREAD_PAGE.fields]

    def crawl(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch, number = fetcher_factory(), TaskContext.get().partitionId() << VIDEO_BITS
        for batch in batches:
            for video_id in batch["video_id"].tolist():
                token, sent = None, set()
                while token not in sent:
                    sent.add(token)
                    if len(sent) > 1 << DEPTH_BITS:
                        raise OverflowError(f"video {video_id} has more pages than page ids allow")
                    page = fetch_patiently(fetch, video_id, token, attempts, pause_seconds)
                    yield pd.DataFrame([{
                        "page_id": (number << DEPTH_BITS) + len(sent) - 1, "video_id": video_id,
                        "fetched_at": datetime.now(timezone.utc), "page_token": token,
                        "next_page_token": page.get("nextPageToken"), "items": page.get("items") or []}], columns=names)
                    token = page.get("nextPageToken")
                    if not token:
                        break
                number += 1

    tasks = int(videos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    targets = videos.select("video_id").where("video_id is not null").distinct()
    # Dealt by a hash of its own: Spark leaves out a repartition by the column that ``distinct`` has
    # just shuffled by, and merges that shuffle's small partitions into one task.
    return targets.repartition(tasks, F.xxhash64("video_id")).sortWithinPartitions("video_id").mapInPandas(crawl, THREAD_PAGE)


def live_page_fetcher(api_key: str) -> PageFetcher:
    """The video site's commentThreads.list endpoint: newest first, 30 per page."""
    from googleapiclient.discovery import build  # imported on the executor; absent offline

    service = build("youtube", "v3", developerKey=api_key)

    def fetch(video_id: str, page_token: str | None) -> dict:
        request = service.commentThreads().list(part="snippet,replies", videoId=video_id, order="time",
                                                pageToken=page_token, maxResults=PAGE_SIZE)
        return request.execute()
    return fetch
