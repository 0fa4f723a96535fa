"""How audiences behave: replies against their parents, turning points, overlap and whole-video opinion."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxpop.functions.text import clean_display_text
from voxpop.operators.reports import top_k, utc_day
from voxpop.schemas import EMOTIONS
from voxpop.session import new_work_dir

POSITIVE, NEGATIVE = ("positive", "very positive"), ("negative", "very negative")
#: Strengths closer than this count as equal.
EQUAL_WITHIN = 1e-12
#: Commenters of all videos in a block; audiences are compared block by block.
AUDIENCE_PER_BLOCK, MIN_BLOCKS = 1_000_000, 4
#: Common commenters that are counted in one step.
COUNTED_AT_ONCE = 4_000_000


def first_replies(pages: DataFrame) -> DataFrame:
    """Each reply from the page where it was first seen, with clean text; replies lacking a required field are left out."""
    items = pages.select("page_id", "parent_id", "video_id", "fetched_at", F.posexplode("items").alias("position", "item"))
    snippet = F.col("item.snippet")
    flat = items.select(
        F.col("item.id").alias("id"), F.struct("fetched_at", "page_id", "position").alias("seen"),
        F.struct("parent_id", "video_id", snippet["publishedAt"].alias("published_at"), snippet["authorDisplayName"].alias("author"),
                 snippet["textDisplay"].alias("text"), snippet["likeCount"].alias("likes")).alias("reply"))
    required = ["id", "reply.published_at", "reply.author", "reply.text", "reply.likes"]
    complete = flat.dropna(subset=["id"])
    for name in required[1:]:
        complete = complete.where(F.col(name).isNotNull())
    first = complete.groupBy("id").agg(F.min_by("reply", "seen").alias("reply")).select("id", "reply.*")
    return first.withColumn("text", clean_display_text(F.col("text"))).drop("likes")


def reply_sentiment(scored_replies: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Scored replies beside the score and label of the comment they answer; a reply without a known parent stays."""
    parents = scored_comments.select(F.col("id").alias("parent_id"), F.col("sentiment_score").alias("parent_score"),
                                     F.col("sentiment_label").alias("parent_label"))
    return scored_replies.join(parents, "parent_id", "left").select(
        "id", "parent_id", "video_id", "published_at", "author", "text", "sentiment_score", "sentiment_label",
        "parent_score", "parent_label", (F.col("sentiment_score") - F.col("parent_score")).alias("difference"))


def side(label: str) -> Column:
    """1 for a positive label, -1 for a negative one, 0 for neutral or none."""
    return F.when(F.col(label).isin(*POSITIVE), 1).when(F.col(label).isin(*NEGATIVE), -1).otherwise(0)


def contested_comments(replies: DataFrame) -> DataFrame:
    """Per answered comment: replies on its side and on the other, from ``reply_sentiment`` rows."""
    agreement = side("sentiment_label") * side("parent_label")
    counted = replies.groupBy("video_id", "parent_id").agg(
        F.count("*").alias("replies"), F.count_distinct("author").alias("repliers"), F.max("parent_label").alias("parent_label"),
        F.avg("sentiment_score").alias("mean_reply_score"), F.count_if(agreement == 1).alias("agreeing"),
        F.count_if(agreement == -1).alias("opposing"))
    return counted.withColumn("opposing_share", F.try_divide("opposing", F.col("agreeing") + F.col("opposing")))


def sentiment_turning_points(comments: DataFrame) -> DataFrame:
    """Per video, the day that splits its comments into the two most different halves.

    Comments are summed per day first; the running sums then read one row a day.
    """
    days = (comments.where("video_id is not null and published_at is not null and sentiment_score is not null")
            .groupBy("video_id", utc_day(F.col("published_at")).alias("day"))
            .agg(F.count("*").alias("n"), F.sum("sentiment_score").alias("s")))
    earlier = Window.partitionBy("video_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("video_id").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    splits = days.select(
        "video_id", "day", F.sum("n").over(earlier).alias("b"), F.sum("s").over(earlier).alias("sb"),
        F.sum("n").over(later).alias("a"), F.sum("s").over(later).alias("sa")).where("b is not null")
    b, a = F.col("b"), F.col("a")
    means = splits.withColumns({"mb": F.col("sb") / b, "ma": F.col("sa") / a})
    strength = (F.col("ma") - F.col("mb")) ** 2 * a * b / (a + b) ** 2
    judged = means.withColumn("strength", strength).withColumn("most", F.max("strength").over(Window.partitionBy("video_id")))
    chosen = judged.where(F.col("strength") >= F.col("most") - EQUAL_WITHIN).groupBy("video_id").agg(
        F.min_by(F.struct("day", "b", "a", "mb", "ma", "strength"), "day").alias("t"))
    return chosen.select(
        "video_id", F.col("t.day").alias("turning_day"), F.col("t.b").alias("comments_before"), F.col("t.a").alias("comments_after"),
        F.col("t.mb").alias("mean_before"), F.col("t.ma").alias("mean_after"),
        F.when(F.col("t.strength") < EQUAL_WITHIN, 0.0).otherwise(F.col("t.strength")).alias("strength"))


def closest_audiences(mine, theirs, k: int):
    """For every video of one block, the ``k`` closest of another block; both are Arrow tables of (video_id, authors)."""
    import numpy as np
    import pyarrow as pa

    ids = theirs["video_id"].to_pylist()
    by_id = sorted(range(len(ids)), key=lambda i: ids[i].encode())  # equal overlaps go to the smaller id
    ids, audiences = [ids[i] for i in by_id], theirs["authors"].combine_chunks().take(pa.array(by_id, pa.int64()))
    place, sizes = {v: i for i, v in enumerate(ids)}, audiences.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    authors, videos = audiences.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(authors, kind="stable")
    authors, videos = authors[order], videos[order]
    rows = []
    for video_id, own in zip(mine["video_id"].to_pylist(), mine["authors"]):
        own = own.values.to_numpy()
        start, end = np.searchsorted(authors, own, "left"), np.searchsorted(authors, own, "right")
        start, often = start[end > start], (end - start)[end > start]
        steps, shared, at, done = np.cumsum(often), np.zeros(len(ids), np.int64), 0, 0
        while at < len(often):
            to = max(at + 1, int(np.searchsorted(steps, done + COUNTED_AT_ONCE, "right")))
            shift = start[at:to] - (steps[at:to] - often[at:to] - done)
            shared += np.bincount(videos[np.arange(steps[to - 1] - done) + np.repeat(shift, often[at:to])], minlength=len(ids))
            at, done = to, steps[to - 1]
        if video_id in place:
            shared[place[video_id]] = 0
        others = np.flatnonzero(shared)
        overlap = shared[others] / (len(own) + sizes[others] - shared[others])
        if len(others) > k:
            close = overlap >= np.partition(overlap, -k)[-k]
            others, overlap = others[close], overlap[close]
        for i in np.argsort(-overlap, kind="stable")[:k]:
            rows.append((video_id, ids[others[i]], int(shared[others[i]]), float(overlap[i])))
    return pa.table([pa.array([r[n] for r in rows], t) for n, t in enumerate((pa.string(), pa.string(), pa.int64(), pa.float64()))],
                    names=["video_id", "other_video_id", "shared", "overlap"])


def shared_audience(comments: DataFrame, k: int = 10, *, audience_per_block: int = AUDIENCE_PER_BLOCK) -> DataFrame:
    """Per video, the ``k`` other videos with the largest share of common commenters.

    Videos are dealt into blocks, and every two blocks meet in one task, which
    counts common commenters in arrays: no row is made for a pair of videos
    unless it is among the closest.
    """
    spark, folder = comments.sparkSession, new_work_dir(comments.sparkSession, "audiences")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    audience = stored(comments.where("video_id is not null and author is not null").select("video_id", "author").distinct(), "audience")
    authors = stored(audience.select("author").distinct().withColumn("number", F.monotonically_increasing_id()), "authors")
    videos = stored(audience.join(authors, "author").groupBy("video_id").agg(F.collect_list("number").alias("authors")), "videos")
    blocks = max(MIN_BLOCKS, math.ceil(audience.count() / audience_per_block))
    own, every = F.pmod(F.xxhash64("video_id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = videos.select("video_id", "authors", own.alias("block"), every.alias("other_block")).groupBy("block", "other_block")
    theirs = videos.select("video_id", "authors", every.alias("block"), own.alias("other_block")).groupBy("block", "other_block")
    close = mine.cogroup(theirs).applyInArrow(
        lambda left, right: closest_audiences(left, right, k), "video_id string, other_video_id string, shared bigint, overlap double")
    ranked = top_k(close, ["video_id"], [F.col("overlap").desc(), F.col("other_video_id")], k)
    return ranked.select("video_id", F.col("rank").cast("int").alias("rank"), "other_video_id", "shared", "overlap")


def video_opinion_report(registry: DataFrame, comments: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per watched video: sentiment, leading emotion and most discussed entity; videos without comments stay."""
    scored = F.col("sentiment_score").isNotNull()
    felt = [e for e in EMOTIONS if e != "neutral"]
    hits = F.array(*[F.struct(F.count_if(F.col("most_relevant_emotion") == e).alias("n"), F.lit(-i).alias("order"), F.lit(e).alias("emotion"))
                     for i, e in enumerate(felt)])
    leading = F.array_max(hits)
    summed = comments.where("video_id is not null").groupBy("video_id").agg(
        F.count("*").alias("comments"), F.count_if(scored).alias("scored"), F.avg("sentiment_score").alias("mean_score"),
        F.try_divide(F.count_if(scored & F.col("sentiment_label").isin(*POSITIVE)), F.count_if(scored)).alias("positive_share"),
        F.try_divide(F.count_if(scored & F.col("sentiment_label").isin(*NEGATIVE)), F.count_if(scored)).alias("negative_share"),
        F.when(leading["n"] > 0, leading["emotion"]).alias("top_emotion"), F.max("published_at").alias("latest_comment_at"))
    named = entities.where("video_id is not null").groupBy("video_id", "entity_name", "entity_type").agg(F.count_distinct("id").alias("n"))
    top = named.groupBy("video_id").agg(F.min_by("entity_name", F.struct(-F.col("n"), "entity_name", "entity_type")).alias("top_entity"))
    return registry.join(summed, "video_id", "left").join(top, "video_id", "left").select(
        "video_id", "requests", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"), "mean_score", "positive_share", "negative_share",
        "top_emotion", "top_entity", "latest_comment_at")
