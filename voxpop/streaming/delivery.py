"""Delivery alarm: comments that the relay accepted and that did not reach the topic in time.

Posts and topic records are read as two streams and meet by comment id in
Spark's checkpointed state, which holds an id's first post and the times of its
records.  A post waits for a record of its id from shortly before to shortly
after it.  Each micro-batch writes the posts that still wait and how far the two
streams have come; the next one takes both over, and raises the alarm for every
post whose wait has ended.  The time that counts is that of the slower stream, so
a topic that lags behind the relay raises no false alarms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.operators.relay import post_only_filter
from voxpop.operators.topic import parse_records
from voxpop.session import start_with_state

DELAY_SECONDS = 600
#: How far either stream may be out of order.
LATENESS_SECONDS = 600

#: Posts that wait, and one row without an id that tells how far posts and records have come; times are microseconds.
WAITING = "id string, posted_at bigint, posts_until bigint, records_until bigint"


def posts_and_records(events: DataFrame, records: DataFrame) -> DataFrame:
    """(id, posted, arrived) of every post and every topic record that has an id; one of the two times is null."""
    nothing = F.lit(None).cast("bigint")
    posted = post_only_filter(events).select("id", F.unix_micros(F.to_timestamp("received_at")).alias("posted"), nothing.alias("arrived"))
    arrived = parse_records(records).select("id", nothing.alias("posted"), F.unix_micros("timestamp").alias("arrived"))
    return posted.unionByName(arrived).where("id is not null and (posted is not null or arrived is not null)")


def deliveries(both: DataFrame) -> DataFrame:
    """Streaming aggregation: per touched id its first post, its records, and whether this batch brought its first post."""
    read_at = F.current_timestamp()  # one for each micro-batch
    return (both.withColumn("read_at", read_at).groupBy("id").agg(
        F.min("posted").alias("posted_at"), F.max("posted").alias("posts_until"), F.max("arrived").alias("records_until"),
        F.collect_set("arrived").alias("records"),
        F.min(F.when(F.col("posted").isNotNull(), F.col("read_at"))).alias("known_since"), F.max("read_at").alias("touched_at"))
        .withColumn("is_new", F.coalesce(F.col("known_since") == F.col("touched_at"), F.lit(False))))


def raise_alarms(touched: DataFrame, batch_id: int, folder: str, delay_seconds: int, lateness_seconds: int) -> None:
    """Write what one micro-batch of ``deliveries`` changed, with its alarms, and the posts that wait on."""
    spark, delay = touched.sparkSession, delay_seconds * 1_000_000
    touched = touched.withColumn("delivered", F.exists("records", lambda r: F.abs(r - F.col("posted_at")) <= delay)).persist()
    try:
        before = (spark.read.schema(WAITING).parquet(f"{folder}_waiting/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], WAITING))
        clock = touched.select("posts_until", "records_until").unionByName(before.select("posts_until", "records_until")).agg(
            F.max("posts_until").alias("posts"), F.max("records_until").alias("records")).first()
        ended = min(clock.posts, clock.records) - lateness_seconds * 1_000_000 - delay if None not in clock else None

        changed = touched.where("posted_at is not null").select("id", "posted_at", "delivered", "is_new")
        old = before.where("id is not null").select("id", F.col("posted_at").alias("old_posted_at"), F.lit(True).alias("waited"))
        waiting = (old.join(changed, "id", "full").where("waited or is_new").where("not coalesce(delivered, false)")
                   .select("id", F.coalesce("posted_at", "old_posted_at").alias("posted_at"))
                   .withColumn("alarm", F.coalesce(F.col("posted_at") < F.lit(ended).cast("bigint"), F.lit(False)))).persist()
        try:
            alarms = waiting.where("alarm").select("id", "posted_at", F.lit(False).alias("delivered"), "alarm")
            (changed.select("id", "posted_at", "delivered", F.lit(False).alias("alarm")).unionByName(alarms)
             .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}"))
            now = spark.createDataFrame([(None, None, clock.posts, clock.records)], WAITING)
            (waiting.where("not alarm").select("id", "posted_at").unionByName(now, allowMissingColumns=True)
             .write.mode("overwrite").parquet(f"{folder}_waiting/batch_id={batch_id}"))
        finally:
            waiting.unpersist()
    finally:
        touched.unpersist()


def start_delivery_check(events: DataFrame, records: DataFrame, folder: str, checkpoint: str, *, delay_seconds: int = DELAY_SECONDS,
                         lateness_seconds: int = LATENESS_SECONDS, available_now: bool = True):
    """Start matching a stream of relay events with a stream of topic records; each batch writes what changed under ``batch_id=N``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        raise_alarms(batch, batch_id, folder, delay_seconds, lateness_seconds)

    writer = (deliveries(posts_and_records(events, records)).writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return start_with_state(records.sparkSession, writer.trigger(availableNow=True) if available_now else writer)


def read_delivery_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms as they were raised, one for each comment."""
    return spark.read.parquet(folder).where("alarm").select("id", F.timestamp_micros("posted_at").alias("posted_at"))


def read_undelivered(spark: SparkSession, folder: str, *, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Every post without a record in time, those whose wait has not ended included."""
    order = F.struct("batch_id", "delivered", "alarm")
    latest = spark.read.parquet(folder).groupBy("id").agg(F.max_by("delivered", order).alias("delivered"), F.min("posted_at").alias("posted_at"))
    return latest.where("not delivered").select(
        "id", F.timestamp_micros("posted_at").alias("posted_at"),
        F.timestamp_micros(F.col("posted_at") + F.lit(delay_seconds).cast("bigint") * 1_000_000).alias("due_at"))
