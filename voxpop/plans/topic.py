"""Jobs over the stored comment topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.operators import topic as ops
from voxpop.operators.quantiles import values_at_ranks
from voxpop.session import checkpoint_root
from voxpop.sources.tables import read_table

DEFAULT_MERGE_CUTOFF = "2026-04-01T00:00:00Z"


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comment_records")


def envelope_decode(spark: SparkSession, root: str) -> DataFrame:
    return ops.envelope_decode(records(spark, root))


def comment_json_parse(spark: SparkSession, root: str) -> DataFrame:
    return ops.comment_json_parse(records(spark, root))


def dedup_by_id(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_by_id(records(spark, root))


def redelivered_comments(spark: SparkSession, root: str) -> DataFrame:
    return ops.redelivered_comments(records(spark, root))


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.quarantined_records(records(spark, root))


def hourly_ingest_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.hourly_ingest_volume(records(spark, root))


def ingest_lag_by_video(spark: SparkSession, root: str) -> DataFrame:
    """Exact min, median (rank ceil(n/2)), p90 (rank ceil(0.9n)) and max lag per video.

    The lags are materialised once (two narrow columns); the per-video order
    statistics come from distributed histogram refinement, not a per-video sort.
    """
    checkpoint_root(spark)
    lags = ops.ingest_lags(ops.dedup_by_id(records(spark, root))).checkpoint()
    stats = lags.groupBy("video_id").agg(F.count(F.lit(1)).alias("comments"),
                                         F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"))
    targets = stats.select("video_id", F.explode(F.array(
        F.struct(F.lit("median_lag").alias("target"), F.ceil(F.col("comments") / 2).alias("rank")),
        F.struct(F.lit("p90_lag").alias("target"), F.ceil(F.col("comments") * 0.9).alias("rank")),
    )).alias("t")).select("video_id", "t.target", F.col("t.rank").cast("long").alias("rank"))
    picked = values_at_ranks(lags, ["video_id"], "lag", targets)
    wide = picked.groupBy("video_id").pivot("target", ["median_lag", "p90_lag"]).agg(F.first("value"))
    return (stats.join(wide, stats["video_id"].eqNullSafe(wide["video_id"]), "left")
            .select(stats["video_id"], "comments", "min_lag", "median_lag", "p90_lag", "max_lag"))


def comment_merge(spark: SparkSession, root: str, cutoff: str = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """First-delivery table before ``cutoff`` upserted with the records from ``cutoff`` on."""
    recs = records(spark, root)
    t = F.to_timestamp(F.lit(cutoff))
    existing = ops.dedup_by_id(recs.where(F.col("timestamp") < t))
    return ops.comment_merge(existing, recs.where(F.col("timestamp") >= t))
