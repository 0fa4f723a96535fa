"""Running totals per video: records and distinct comments that have reached the topic.

Spark's checkpointed state holds each video's totals and the ids that it has
counted, so one query updates both and a restart neither repeats nor loses a
record.  A micro-batch works on its own records only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.operators.topic import parse_records
from voxpop.session import start_with_state


def running_totals(parsed: DataFrame) -> DataFrame:
    """Streaming aggregation per video: every record counts once, and every id where it first comes."""
    counted = parsed.select("video_id", F.lit(1).alias("records"), F.lit(0).alias("ids"), F.unix_micros("timestamp").alias("micros"))
    new_ids = parsed.where("id is not null").select("video_id", "id").dropDuplicates(["video_id", "id"]).select(
        "video_id", F.lit(0).alias("records"), F.lit(1).alias("ids"), F.lit(None).cast("bigint").alias("micros"))
    return counted.unionByName(new_ids).groupBy("video_id").agg(
        F.sum("records").alias("records"), F.sum("ids").alias("distinct_ids"), F.max("micros").alias("last"))


def start_video_counts(records: DataFrame, folder: str, checkpoint: str, *, available_now: bool = True):
    """Start counting a stream of topic records; each batch writes the new totals of the videos it touched under ``batch_id=N``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = running_totals(parse_records(records)).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return start_with_state(records.sparkSession, writer.trigger(availableNow=True) if available_now else writer)


def read_video_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest totals of every video."""
    latest = spark.read.parquet(folder).groupBy("video_id").agg(F.max_by(F.struct("records", "distinct_ids", "last"), "records").alias("t"))
    return latest.select("video_id", "t.records", "t.distinct_ids", F.timestamp_micros("t.last").alias("last_timestamp"))
