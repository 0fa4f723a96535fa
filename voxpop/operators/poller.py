"""Replay of a single-process poller's stop-at-first-seen rule over stored pages.

The poller visits a video's pages in fetch order with a seen set that starts
empty.  It walks each page oldest first (last item first), passes over items
without an id, stops the page at the first id already seen, and otherwise
adds accepted ids.  Comments on a page behind a seen one are never sent.  The
replay lists the accepted ids that never entered the set.

Where a page stops depends only on pages before it.  So the replay guesses that
no page stops, works out from the guess which ids are seen when, from these
where every page stops, and goes on with that as the next guess.  Each guess
settles at least the next page of every video, and most pages at once; a guess
that comes back after two steps is the answer.  A step handles all videos
together and spreads a busy one by its ids and pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.operators.collector import _accepted, thread_page_scan
from voxpop.session import new_work_dir

STOPS = "page_id bigint, stop int"


def _sent(items: DataFrame, stops: DataFrame) -> DataFrame:
    """Accepted items, each with whether the walk gets to it."""
    return items.where("accepted").join(stops, "page_id", "left").withColumn("sent", F.expr("stop is null or position > stop"))


def _next_stops(repeated: DataFrame, stops: DataFrame) -> DataFrame:
    """Where pages stop if ids are seen as ``stops`` has it."""
    seen = _sent(repeated, stops).where("sent").groupBy("video_id", "id").agg(F.min("visit").alias("seen"))
    return repeated.join(seen, ["video_id", "id"]).where("seen < visit").groupBy("page_id").agg(F.max("position").alias("stop"))


def missed_by_poller(pages: DataFrame) -> DataFrame:
    """video_id, id and first_fetched_at of every accepted comment that the poller would never send."""
    spark, path = pages.sparkSession, new_work_dir(pages.sparkSession, "poller")
    scan = thread_page_scan(pages)
    visit = F.struct("fetched_at", "page_id", -F.col("position"))
    scan.where("thread_id is not null").select(
        "video_id", "page_id", "position", F.col("thread_id").alias("id"), _accepted(scan).alias("accepted"), visit.alias("visit"),
    ).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    # Only an id that comes up again can stop a page.
    again = items.groupBy("video_id", "id").agg(F.count("*").alias("n"), F.max("accepted").alias("any")).where("n > 1 and any")
    items.join(again.select("video_id", "id"), ["video_id", "id"]).write.parquet(f"{path}/repeated")
    repeated = spark.read.parquet(f"{path}/repeated")
    stops, settled, passes = spark.createDataFrame([], STOPS), False, 0
    while not settled:
        _next_stops(repeated, _next_stops(repeated, stops)).write.parquet(f"{path}/stops-{passes}")
        after = spark.read.schema(STOPS).parquet(f"{path}/stops-{passes}")
        changed = after.join(stops.withColumnRenamed("stop", "before"), "page_id", "full").where("not stop <=> before")
        stops, settled, passes = after, changed.isEmpty(), passes + 1
    return (_sent(items, stops).groupBy("video_id", "id").agg(F.min("visit.fetched_at").alias("first_fetched_at"), F.max("sent").alias("sent"))
            .where("not sent").drop("sent"))
