"""Live collection: crawl the comments of all watched videos as one stream that can stop and resume.

A stream of watch requests starts a crawl for each new video.  Where a crawl
stands (the token to send next) is kept in Spark's checkpointed state, one entry
for each video, and a timer calls for the video's next turn.  In a turn a task
fetches a few pages, so long crawls take turns with short ones, and a stop costs
no more than the turns of the running micro-batch, which are taken again.  A
request that fails sets the timer to a later time and holds up no other video.

Every micro-batch writes the comments served, as rows and as records for the
comment topic, under ``batch_id=N``; a batch that is run again overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voxpop.functions.text import clean_display_text
from voxpop.operators import relay
from voxpop.session import start_with_state
from voxpop.sources import topic as topic_source
from voxpop.sources.paged import PageFetcher

PAGES_PER_TURN = 20
RETRY_SECONDS = 600.0

#: Stands in for a video in the rows that keep a resumed query going: timers alone start no micro-batch after a restart.
HEARTBEAT = ""

SERVED = ("video_id string, page int, position int, id string, published_at string, author string, text string, "
          "like_count int, finished boolean")
COLLECTED = ("video_id", "page", "position", "id", "published_at", "author", "text", "like_count")


@dataclass(frozen=True)
class CollectionOutputs:
    """Where a live collection writes, and its checkpoint."""

    root: str
    checkpoint: str

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def page_crawler(service: Callable[[], PageFetcher], pages_per_turn: int, retry_seconds: float) -> Callable:
    """The function that fetches a video's pages from the newest on, some at a time."""
    clients: list[PageFetcher] = []  # one for each task

    def crawl(key, batches, state: GroupState) -> Iterator:
        for _ in batches:  # how often a video was asked for does not matter
            pass
        waiting = state.exists and not state.get[2]
        if key[0] == HEARTBEAT or state.exists and not (state.hasTimedOut and waiting):
            if waiting:  # a further request for a video whose turn is still to come
                state.setTimeoutDuration(max(1, state.get[3] - state.getCurrentProcessingTimeMs()))
            return
        token, pages = state.get[:2] if state.exists else (None, 0)
        if not clients:
            clients.append(service())
        pause, finished = 0.0, False
        for _ in range(pages_per_turn):
            try:
                answer = clients[0](key[0], token)
            except Exception:  # whatever the service's client raises, the page is asked for again
                pause = retry_seconds
                break
            pages += 1
            finished = answer.get("nextPageToken") in (None, "", token)
            yield served_rows(key[0], pages, answer.get("items") or [], finished)
            token = answer.get("nextPageToken")
            if finished:
                break
        wait = max(1, int(1000 * pause))
        state.update((token, pages, finished, state.getCurrentProcessingTimeMs() + wait))
        if not finished:
            state.setTimeoutDuration(wait)
    return crawl


SERVED_NAMES = [column.split()[0] for column in SERVED.split(", ")]


def served_rows(video_id: str, page: int, items: list[dict], finished: bool):
    """A page's comments as served, and after the last page the mark that it has been read."""
    import pandas as pd

    rows = [served_row(video_id, page, i, item, False) for i, item in enumerate(items)]
    return pd.DataFrame(rows + [served_row(video_id, page, None, None, True)] * finished, columns=SERVED_NAMES)


def served_row(video_id: str, page: int, position: int | None, item: dict | None, finished: bool) -> tuple:
    """One comment thread as served, or the mark that a video's last page has been read."""
    item = item or {}
    comment = ((item.get("snippet") or {}).get("topLevelComment") or {}).get("snippet") or {}
    return (video_id, page, position, item.get("id"), comment.get("publishedAt"), comment.get("authorDisplayName"),
            comment.get("textDisplay"), comment.get("likeCount"), finished)


def start_live_collection(requests: DataFrame, service: Callable[[], PageFetcher], outputs: CollectionOutputs, *,
                          pages_per_turn: int = PAGES_PER_TURN, retry_seconds: float = RETRY_SECONDS, one_turn: bool = False,
                          bootstrap_servers: str | None = None, topic: str = topic_source.DEFAULT_TOPIC):
    """Start crawling every video that the stream ``requests`` names in ``video_id``.

    The query runs until it is stopped; with ``one_turn`` it ends by itself after
    one turn of every video that is due, and goes on when started again.  Comments go to the topic of a broker,
    where there is one, and else to the record folder ``records``.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        served = batch.persist()
        try:
            served.where("finished").select("video_id").write.mode("overwrite").parquet(f"{outputs.folder('finished')}/batch_id={batch_id}")
            path = f"{outputs.folder('comments')}/batch_id={batch_id}"
            cleaned = served.where("not finished").withColumn("text", clean_display_text(F.col("text")))
            cleaned.select(*COLLECTED).write.mode("overwrite").parquet(path)
        finally:
            served.unpersist()
        comments = batch.sparkSession.read.parquet(path).withColumn("type", F.lit("comment"))
        topic_source.publish(relay.topic_records(relay.comment_json_encode(comments), topic), mode="overwrite", topic=topic,
                             record_folder=f"{outputs.folder('records')}/batch_id={batch_id}", bootstrap_servers=bootstrap_servers)

    crawler = page_crawler(service, pages_per_turn, retry_seconds)
    beats = requests.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.lit(HEARTBEAT).alias("video_id"))
    named = requests.where(F.col("video_id") != HEARTBEAT).select("video_id")
    crawled = (named.unionByName(beats).groupBy("video_id")
               .applyInPandasWithState(crawler, SERVED, "token string, pages int, finished boolean, due_ms bigint", "update",
                                       GroupStateTimeout.ProcessingTimeTimeout))
    writer = crawled.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", outputs.checkpoint)
    return start_with_state(requests.sparkSession, writer.trigger(once=True) if one_turn else writer)


def read_collected(spark: SparkSession, outputs: CollectionOutputs) -> DataFrame:
    """The comments collected so far, with the page and position that each was served at."""
    return spark.read.parquet(outputs.folder("comments")).select(*COLLECTED)


def collect_until_finished(start: Callable, spark: SparkSession, outputs: CollectionOutputs, videos: int) -> None:
    """Give all videos turns until so many of them have been read to their last page.

    ``start`` starts a live collection of one turn; each turn resumes from the
    checkpoint that the one before it left.
    """
    finished = 0
    while finished < videos:
        start().awaitTermination()
        finished = spark.read.parquet(outputs.folder("finished")).count()
