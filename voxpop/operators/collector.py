"""Operators over stored comment-thread pages (the collector's side).

Items are the elements of ``thread_pages.items``; ``position`` is an item's
0-based index within its page.  An item is *accepted* when its id and its
top-level snippet's author, text, publish time and like count are all present.
An id's *first sighting* is its accepted item with the earliest fetched_at,
then smallest page_id, then position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxpop.functions.text import clean_display_text, html_unescape, strip_tags
from voxpop.operators.running import running_sum

PAGE_COLUMNS = ("page_id", "video_id", "fetched_at", "page_token", "next_page_token")
_SNIPPET = "item.snippet.topLevelComment.snippet"

# Required fields in reporting order: output name -> thread-scan column.
REQUIRED = (("id", "thread_id"), ("authorDisplayName", "author"), ("textDisplay", "text_display"),
            ("publishedAt", "published_at"), ("likeCount", "like_count"))


def thread_page_scan(pages: DataFrame) -> DataFrame:
    """One row per item of every page, with the page's context; empty pages give no rows."""
    return pages.select(*PAGE_COLUMNS, F.posexplode("items").alias("position", "item")).select(
        "page_id", F.col("position").cast("int").alias("position"), "video_id", "fetched_at",
        "page_token", "next_page_token",
        F.col("item.id").alias("thread_id"),
        F.col("item.snippet.videoId").alias("item_video_id"),
        F.col("item.snippet.totalReplyCount").alias("reply_count"),
        F.col(f"{_SNIPPET}.authorDisplayName").alias("author"),
        F.col(f"{_SNIPPET}.textDisplay").alias("text_display"),
        F.col(f"{_SNIPPET}.publishedAt").alias("published_at"),
        F.col(f"{_SNIPPET}.updatedAt").alias("updated_at"),
        F.col(f"{_SNIPPET}.likeCount").alias("like_count"),
    )


def _accepted(scan: DataFrame) -> Column:
    missing = [F.col(c).isNull() for _, c in REQUIRED]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    return ~any_missing


def required_field_split(pages: DataFrame) -> DataFrame:
    """Every item with accepted = no required field missing, and the missing names as reason."""
    scan = thread_page_scan(pages)
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(name)) for name, c in REQUIRED])
    return scan.select("page_id", "position", F.col("thread_id").alias("id"),
                       _accepted(scan).alias("accepted"),
                       F.when(~_accepted(scan), reason).alias("reason"))


def comment_flatten(pages: DataFrame) -> DataFrame:
    """Accepted items as flat comment records with their page context; text is still HTML."""
    scan = thread_page_scan(pages)
    return scan.where(_accepted(scan)).select(
        "page_id", "position", "fetched_at", F.lit("comment").alias("type"),
        F.col("thread_id").alias("id"), "published_at", "author",
        F.col("text_display").alias("text"), "like_count", "video_id")


def html_unescape_items(pages: DataFrame) -> DataFrame:
    """Display text of every item with character references decoded once."""
    scan = thread_page_scan(pages).where(F.col("text_display").isNotNull())
    return scan.select("page_id", "position", html_unescape(F.col("text_display")).alias("text"))


def strip_tags_items(pages: DataFrame) -> DataFrame:
    """Decoded display text with tags removed."""
    return html_unescape_items(pages).select("page_id", "position", strip_tags(F.col("text")).alias("text"))


def _sighting_order() -> Column:
    return F.struct("fetched_at", "page_id", "position")


def first_sightings(flat: DataFrame) -> DataFrame:
    """One row per id: the flattened item of its first sighting (partial aggregation by id)."""
    cols = [c for c in flat.columns if c != "id"]
    return (flat.groupBy("id")
            .agg(F.min_by(F.struct(*cols), _sighting_order()).alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def new_comments_only(flat: DataFrame, seen: DataFrame) -> DataFrame:
    """Items whose id the collector has not seen (exact match); every new item stays."""
    return flat.join(seen.select(F.col("comment_id").alias("id")), "id", "left_anti").select(*flat.columns)


def collect_new_comments(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """New, clean, deduplicated comment records ready for the topic.

    Dedup runs before the text cleanup, so the Python decoder only sees one
    copy of each comment.
    """
    first = first_sightings(comment_flatten(pages))
    fresh = new_comments_only(first, seen)
    return fresh.select("id", "type", "published_at", "author",
                        clean_display_text(F.col("text")).alias("text"), "like_count", "video_id")


def watched_comments(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """Clean comments on the pages of the registry's videos, each as first seen there, at the time of that page."""
    first = first_sightings(comment_flatten(pages.join(registry.select("video_id"), "video_id", "left_semi")))
    return first.select("id", "type", "published_at", "author", clean_display_text(F.col("text")).alias("text"), "like_count",
                        F.col("fetched_at").alias("timestamp"), "video_id")


def latest_comments(pages: DataFrame, n: int = 30) -> DataFrame:
    """Per video, its n newest distinct comments, position 1 being the oldest kept.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so a hot video sends at most n rows per map task.
    """
    first = first_sightings(comment_flatten(pages))
    published = F.try_to_timestamp("published_at")
    by_newest = Window.partitionBy("video_id").orderBy(published.desc(), F.col("id").asc())
    top = first.withColumn("_rank", F.row_number().over(by_newest)).where(F.col("_rank") <= n)
    kept = F.count(F.lit(1)).over(Window.partitionBy("video_id"))
    return top.select("video_id", (kept - F.col("_rank") + 1).cast("int").alias("position"),
                      "id", "published_at", "author", "text", "like_count")


def ingest_running_count(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Per page: ids new to the video (and not seen before) and the video's running total."""
    flat = comment_flatten(pages)
    firsts = (flat.groupBy("video_id", "id")
              .agg(F.min(F.struct("fetched_at", "page_id")).alias("first"))
              .join(seen.select(F.col("comment_id").alias("id")).distinct(), "id", "left_anti"))
    gained = firsts.groupBy(F.col("first.page_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("new_comments"))
    per_page = (pages.select("video_id", "page_id", "fetched_at")
                .join(gained, "page_id", "left")
                .withColumn("new_comments", F.coalesce("new_comments", F.lit(0)).cast("long")))
    return running_sum(per_page, ["video_id"], ["fetched_at", "page_id"], "new_comments",
                       "running_total", chunk=F.date_trunc("day", "fetched_at")).select(
        "video_id", "page_id", "fetched_at", "new_comments", "running_total")


def seen_set_update(seen: DataFrame, pages: DataFrame) -> DataFrame:
    """The saved seen set merged with ids accepted from pages; earliest sighting kept."""
    flat = comment_flatten(pages).select(F.col("id").alias("comment_id"), "video_id",
                                         F.col("fetched_at").alias("seen_at"))
    both = seen.select("comment_id", "video_id", "seen_at").unionByName(flat)
    return both.groupBy("comment_id").agg(
        F.min("seen_at").alias("seen_at"),
        F.min_by("video_id", F.when(F.col("video_id").isNotNull(), F.col("seen_at"))).alias("video_id"))


def like_growth(pages: DataFrame) -> DataFrame:
    """Per id: fetch count and like counts at the first and last fetch."""
    flat = comment_flatten(pages)
    order = _sighting_order()
    return (flat.groupBy("id")
            .agg(F.min_by("video_id", order).alias("video_id"),
                 F.count(F.lit(1)).alias("fetches"),
                 F.min_by("like_count", order).alias("first_likes"),
                 F.max_by("like_count", order).alias("last_likes"))
            .withColumn("gained", (F.col("last_likes") - F.col("first_likes")).cast("int")))
