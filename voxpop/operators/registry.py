"""The watch list: videos to collect, from requested URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.functions.urls import video_id_from_url


def video_id_extract(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "url", video_id_from_url(F.col("url")).alias("video_id"))


def video_registry(requests: DataFrame) -> DataFrame:
    """One row per named video: request count, distinct requesters, first request time."""
    named = requests.withColumn("video_id", video_id_from_url(F.col("url"))).where(F.col("video_id").isNotNull())
    return named.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("requested_by").alias("requesters"),
        F.min("requested_at").alias("first_requested_at"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose URL names no video."""
    return (requests.withColumn("video_id", video_id_from_url(F.col("url")))
            .where(F.col("video_id").isNull()).drop("video_id"))
