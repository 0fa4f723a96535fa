"""Waves of comments: runs of comments on a video without a longer pause between them.

A video's comments are cut into UTC days first, and each day into its own waves;
only these, a few for each day, are then put in order for the whole video, where
one may go on after midnight.  So no task sorts all comments of a busy video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxpop.operators.reports import utc_day
from voxpop.session import new_work_dir

GAP_SECONDS = 1800


def comment_waves(comments: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per video its waves, with their first and last comment, size, people and mood.

    A comment that follows the one before it by less than the gap belongs to the
    same wave.  Comments without a video form a group of their own, and those
    without a date are left out.
    """
    spark, path = comments.sparkSession, new_work_dir(comments.sparkSession, "waves")
    at, gap = F.unix_micros("published_at"), gap_seconds * 1_000_000
    in_day = Window.partitionBy("video_id", "day").orderBy("at")
    timed = comments.where("published_at is not null").select("video_id", utc_day(F.col("published_at")).alias("day"), at.alias("at"), "author", "sentiment_score")
    begins = F.coalesce((F.col("at") - F.lag("at").over(in_day) >= gap).cast("int"), F.lit(1))
    (timed.withColumn("begins", begins).withColumn("number", F.sum("begins").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
     .drop("begins").write.parquet(path))
    rows = spark.read.parquet(path)
    parts = rows.groupBy("video_id", "day", "number").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_video = Window.partitionBy("video_id").orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(in_video) >= gap, F.lit(True))
    started = F.max(F.when(F.col("new"), F.col("first"))).over(in_video.rowsBetween(Window.unboundedPreceding, 0))
    waves = parts.withColumn("new", new).select(F.col("video_id").alias("video"), F.col("day").alias("on"), F.col("number").alias("part"), started.alias("started"))
    same = rows["video_id"].eqNullSafe(waves["video"]) & (rows["day"] == waves["on"]) & (rows["number"] == waves["part"])
    return rows.join(waves, same).groupBy("video_id", "started").agg(
        F.max("at").alias("ended"), F.count(F.lit(1)).alias("comments"), F.count_distinct("author").alias("commenters"), F.avg("sentiment_score").alias("mean_score")).select(
        "video_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "comments", "commenters", "mean_score")


def store_waves(fresh: DataFrame, comments: DataFrame, folder: str, refresh: int, gap_seconds: int = GAP_SECONDS) -> None:
    """Bring the stored waves of the videos that ``fresh`` comments belong to up to date, however late these come.

    ``comments`` are all comments so far, the fresh ones included.  Refreshes are
    numbered upwards; a video's waves are those of its latest refresh.
    """
    touched = fresh.select(F.col("video_id").alias("video")).distinct()
    concerned = comments.join(touched, comments["video_id"].eqNullSafe(touched["video"]), "left_semi")
    comment_waves(concerned, gap_seconds).write.parquet(f"{folder}/refresh={refresh}")


def read_waves(spark: SparkSession, folder: str) -> DataFrame:
    """The stored waves of every video."""
    stored = spark.read.parquet(folder)
    latest = stored.groupBy(F.col("video_id").alias("video")).agg(F.max("refresh").alias("newest"))
    return stored.join(latest, stored["video_id"].eqNullSafe(latest["video"]) & (stored["refresh"] == latest["newest"]), "left_semi").drop("refresh")
