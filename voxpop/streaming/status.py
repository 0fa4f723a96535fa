"""Live status of the collector: what each video's last page calls for, and whether its polling has stalled.

Fetched pages are read as a stream, in the order in which they were fetched.
Spark's checkpointed state holds each video's status and the ids known from its
earlier pages; every new page gives the video a new status.  An event-time timer
runs from then on: if the next page is overdue when the stream's time passes it,
the video is reported although no page of it arrives.

Every micro-batch writes the statuses that changed, and no others, under
``batch_id=N``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voxpop.operators.polling import POLL_SECONDS, RETRY_SECONDS
from voxpop.session import start_with_state

#: How long after it was due a page may come before the video counts as stalled.
PATIENCE_SECONDS = 86_400
#: How far pages of different videos may come out of order.
LATENESS = "1 hour"

STATUS = "pages bigint, comments bigint, fetched bigint, state string, page_token string, due bigint, stalls bigint"
STATUS_NAMES = [column.split()[0] for column in STATUS.split(", ")]


def page_items(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each item of each page, or one for a page without items; ``seen`` marks ids the collector knew before."""
    def narrow(item):
        shown = item["snippet"]["topLevelComment"]["snippet"]
        needed = [item["id"], *(shown[f] for f in ("authorDisplayName", "textDisplay", "publishedAt", "likeCount"))]
        accepted = F.lit(True)
        for value in needed:
            accepted = accepted & value.isNotNull()
        return F.struct(item["id"].alias("id"), accepted.alias("accepted"))

    items = pages.select("video_id", "page_id", "fetched_at", "page_token", "next_page_token", F.col("items").isNull().alias("failed"),
                         F.explode_outer(F.transform("items", narrow)).alias("item"))
    known = seen.where("comment_id is not null").select(F.col("comment_id").alias("id"), F.lit(True).alias("seen")).distinct()
    flat = items.select("*", "item.id", F.col("item").isNotNull().alias("filled"), F.coalesce("item.accepted", F.lit(False)).alias("accepted")).drop("item")
    return flat.join(known, "id", "left").withColumn("seen", F.coalesce("seen", F.lit(False))).withColumn("fetched", F.unix_micros("fetched_at"))


def video_follower(patience_seconds: int) -> Callable:
    """The function that follows a video's pages; times are microseconds."""
    patience = patience_seconds * 1_000_000

    def row(key, status: dict, alarm: bool):
        import pandas as pd

        return pd.DataFrame([(key[0], *(status[name] for name in STATUS_NAMES), alarm)], columns=["video_id", *STATUS_NAMES, "alarm"])

    def follow(key, batches, state: GroupState) -> Iterator:
        *values, known = state.get if state.exists else (*[0] * len(STATUS_NAMES), [])
        status, known = dict(zip(STATUS_NAMES, values)), set(known)
        if state.hasTimedOut:
            yield row(key, status, True)
            return
        pages: dict[tuple, list] = {}
        for batch in batches:
            for item in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                pages.setdefault((item.fetched, item.page_id), []).append(item)
        for _, page in sorted(pages.items()):
            status = after(status, known, page, patience)
        state.update((*(status[name] for name in STATUS_NAMES), sorted(known)))
        state.setTimeoutTimestamp(max((status["due"] + patience) // 1000, state.getCurrentWatermarkMs()) + 1)
        yield row(key, status, False)
    return follow


def after(status: dict, known: set[str], page: list, patience: int) -> dict:
    """The status that a further page leads to; its accepted ids are added to ``known``."""
    first, comments = page[0], status["comments"]
    fetched = int(first.fetched)
    late = status["pages"] > 0 and fetched > status["due"] + patience
    met_before = any(item.id in known for item in page if item.id is not None)
    for item in page:
        if item.id is not None and item.accepted and item.id not in known:
            known.add(item.id)
            comments += not item.seen
    state, token = "continue", first.next_page_token
    if first.failed:
        state, token = "retry", first.page_token
    elif not any(item.filled for item in page):
        state, token = "wait", None
    elif met_before:
        state, token = "restart", None
    pause = RETRY_SECONDS if state == "retry" else POLL_SECONDS
    return {"pages": status["pages"] + 1, "comments": int(comments), "fetched": fetched, "state": state, "page_token": token,
            "due": fetched + pause * 1_000_000, "stalls": status["stalls"] + int(late)}


def start_collector_status(pages: DataFrame, seen: DataFrame, folder: str, checkpoint: str, *,
                           patience_seconds: int = PATIENCE_SECONDS, lateness: str = LATENESS, available_now: bool = True):
    """Start keeping the status of every video in a stream of fetched pages."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    items = page_items(pages.withWatermark("fetched_at", lateness), seen)
    statuses = items.groupBy("video_id").applyInPandasWithState(
        video_follower(patience_seconds), f"video_id string, {STATUS}, alarm boolean", f"{STATUS}, known array<string>", "update",
        GroupStateTimeout.EventTimeTimeout)
    writer = statuses.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return start_with_state(pages.sparkSession, writer.trigger(availableNow=True) if available_now else writer)


def read_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Stalled videos as they were reported, with the time at which their next page had been due."""
    return spark.read.parquet(folder).where("alarm").select("video_id", "pages", F.timestamp_micros("due").alias("due_at"))


def read_status(spark: SparkSession, folder: str, *, patience_seconds: int = PATIENCE_SECONDS) -> DataFrame:
    """The present status of every video, as of the latest page of any."""
    latest = spark.read.parquet(folder).groupBy("video_id").agg(F.max_by(F.struct(*STATUS_NAMES), "pages").alias("s")).select("video_id", "s.*")
    now = latest.agg(F.max("fetched").alias("now"))
    overdue = F.col("due") + F.lit(patience_seconds).cast("bigint") * 1_000_000 < F.col("now")
    return latest.join(F.broadcast(now)).select(
        "video_id", "pages", "comments", "state", "page_token", F.timestamp_micros("due").alias("due_at"),
        (F.col("stalls") + overdue.cast("bigint")).alias("stalls"), overdue.alias("overdue"))
