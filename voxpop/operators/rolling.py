"""Audience of the last days, from stored summaries that can be merged.

Counting the different people of 28 days exactly means reading 28 days of
comments for every new one.  Here each video and day has a stored summary
instead: its number of comments, and sketches of who commented and of the like
counts.  Sketches of several days merge into that of all of them, so a refresh
reads the comments of new or changed days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.operators.reports import utc_day

WINDOW_DAYS = 28
#: Sizes of the sketches: estimates of people have a standard error of 0.8 %, positions of medians one below 0.1 %.
PEOPLE_LG_K, LIKES_K = 14, 4096


def daily_summaries(comments: DataFrame) -> DataFrame:
    """One summary for each video and UTC day of publication; comments without a date are left out."""
    likes = F.col("like_count").cast("bigint")
    return comments.where("published_at is not null").groupBy("video_id", utc_day(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("comments"), F.count("author").alias("signed"), F.count("like_count").alias("liked"),
        F.hll_sketch_agg("author", PEOPLE_LG_K).alias("people"), F.kll_sketch_agg_bigint(likes, LIKES_K).alias("likes"))


def store_summaries(comments: DataFrame, folder: str, refresh: int) -> None:
    """Store the summaries of the days that ``comments`` covers, all comments of those days included.

    Refreshes are numbered upwards; a day counts as its latest refresh has it.
    """
    daily_summaries(comments).write.parquet(f"{folder}/refresh={refresh}")


def rolling_audience(spark: SparkSession, folder: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per video and day with a comment, over that day and those before it: comments, an estimate of the people and a median of the likes."""
    stored = spark.read.parquet(folder)
    latest = stored.groupBy("day").agg(F.max("refresh").alias("refresh"))
    summaries = stored.join(latest, ["day", "refresh"])
    active = summaries.select(F.col("video_id").alias("video"), F.col("day").alias("counted_on"))
    counted = summaries.withColumn("counted_on", F.explode(F.sequence("day", F.date_add("day", window_days - 1))))
    within = counted.join(active, counted["video_id"].eqNullSafe(active["video"]) & (counted["counted_on"] == active["counted_on"]), "left_semi")
    merged = within.groupBy("video_id", F.col("counted_on").alias("day")).agg(
        F.sum("comments").alias("comments"), F.sum("signed").alias("signed"), F.sum("liked").alias("liked"),
        F.hll_union_agg("people").alias("people"), F.kll_merge_agg_bigint("likes", LIKES_K).alias("likes"))
    people = F.when(F.col("signed") > 0, F.hll_sketch_estimate("people")).otherwise(0)
    median = F.when(F.col("liked") > 0, F.kll_sketch_get_quantile_bigint("likes", F.lit(0.5)))
    return merged.select("video_id", "day", "comments", people.cast("bigint").alias("commenters"), median.cast("int").alias("median_likes"))
