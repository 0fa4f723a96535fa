"""What the collector should do next: which page to ask for, and which comments to publish again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.functions.text import clean_display_text
from voxpop.operators.collector import comment_flatten, first_sightings
from voxpop.operators.relay import post_only_filter

#: Seconds to wait before a video's first poll, between polls, and after an error.
START_SECONDS, POLL_SECONDS, RETRY_SECONDS = 60, 30, 600


def next_page_requests(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """Per watched video, the page to request next and when.

    Its last page decides: an error is tried again, new comments lead to the next
    page, and a page that holds a comment known from earlier ones ends the crawl.
    """
    latest = pages.groupBy("video_id").agg(F.max_by(
        F.struct("page_id", "fetched_at", "page_token", "next_page_token", F.col("items.id").alias("ids")),
        F.struct("fetched_at", "page_id")).alias("last"))
    asked = latest.select("video_id", F.col("last.page_id").alias("last_page"), F.explode("last.ids").alias("id"))
    known = (comment_flatten(pages).select("video_id", "id", "page_id").join(asked, ["video_id", "id"])
             .where("page_id <> last_page").select("video_id").distinct().withColumn("known", F.lit(True)))
    joined = registry.join(latest, "video_id", "left").join(known, "video_id", "left")
    state = (F.when(F.col("last").isNull(), "start").when(F.col("last.ids").isNull(), "retry")
             .when(F.size("last.ids") == 0, "wait").when(F.col("known"), "restart").otherwise("continue"))
    judged = joined.withColumn("state", state)
    token = F.when(F.col("state") == "retry", F.col("last.page_token")).when(F.col("state") == "continue", F.col("last.next_page_token"))
    since = F.coalesce("last.fetched_at", "first_requested_at")
    pause = F.when(F.col("state") == "start", START_SECONDS).when(F.col("state") == "retry", RETRY_SECONDS).otherwise(POLL_SECONDS)
    return judged.select("video_id", "state", token.alias("page_token"),
                         F.timestamp_micros(F.unix_micros(since) + pause.cast("bigint") * 1_000_000).alias("due_at"))


def lost_comments(pages: DataFrame, seen: DataFrame, delivered: DataFrame, relay_events: DataFrame) -> DataFrame:
    """Comments marked as seen that never reached the topic, ready to be published again.

    ``delivered`` holds the topic's comment ids in ``id``.  ``relayed`` tells
    whether the relay had received the comment.
    """
    marked = seen.where("comment_id is not null").groupBy(F.col("comment_id").alias("id")).agg(F.min("seen_at").alias("seen_at"))
    posted = post_only_filter(relay_events).where("id is not null").select("id", F.lit(True).alias("relayed")).distinct()
    lost = first_sightings(comment_flatten(pages)).join(marked, "id").join(delivered.where("id is not null").select("id"), "id", "left_anti")
    return lost.join(posted, "id", "left").select(
        "id", "type", "published_at", "author", clean_display_text(F.col("text")).alias("text"), "like_count", "video_id",
        "seen_at", F.coalesce("relayed", F.lit(False)).alias("relayed"))
