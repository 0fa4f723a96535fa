"""Streaming jobs over the comment topic, runnable against a stored topic table.

Given a folder of stored tables, a job lands ``comment_records`` into a
record folder (in delivery order, bounded files) and replays it as a stream
with the production code path: the same source options, state, checkpoints
and sinks as against Kafka.  With ``phases=2`` the records before and after
a cutoff are landed and processed separately, stopping and restarting the
query from its checkpoint in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.operators import relay, topic as topic_ops
from voxpop.plans.collector import read_pages
from voxpop.plans.enrichment import lexicons
from voxpop.schemas import THREAD_PAGE
from voxpop.session import new_work_dir, start_with_state
from voxpop.sources import topic as topic_source
from voxpop.sources.tables import read_table
from voxpop.streaming import delivery, status, video_counts
from voxpop.streaming.enrichment import (EnrichmentOutputs, Scorer, lexicon_scorer, read_comment_table, read_entity_counts,
                                         read_entity_table, read_quarantine, read_window_counts,
                                         start_enrichment_stream)

RESTART_CUTOFF = "2026-04-01T00:00:00Z"
COMMENT_COLUMNS = ("type", "id", "published_at", "author", "text", "like_count", "video_id", "timestamp")


def _phases(records: DataFrame, phases: int, cutoff: str = RESTART_CUTOFF):
    if phases == 1:
        return [records]
    t = F.to_timestamp(F.lit(cutoff))
    return [records.where(F.col("timestamp") < t), records.where(F.col("timestamp") >= t)]


def replay(spark: SparkSession, root: str, work: str, run_phase, phases: int = 1) -> None:
    """Land the stored topic (in one or two phases), calling ``run_phase(record_folder)`` after each."""
    folder = f"{work}/records"
    for i, part in enumerate(_phases(read_table(spark, root, "comment_records"), phases)):
        topic_source.land_records(part, f"{folder}/phase={i}")
        run_phase(folder)


def _records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return topic_source.topic_stream(spark, folder + "/*")


def run_enrichment(spark: SparkSession, root: str, score: Scorer, *, console: bool = False, phases: int = 1) -> EnrichmentOutputs:
    """Replay the stored topic through the enrichment stream into a new folder.

    With two phases the query stops after the first and resumes from its
    checkpoint.
    """
    work = new_work_dir(spark, "enrichment")
    outputs = EnrichmentOutputs(f"{work}/tables", checkpoint=f"{work}/checkpoint")
    replay(spark, root, work, lambda folder: start_enrichment_stream(
        _records_stream(spark, folder), score, outputs, console=console).awaitTermination(), phases)
    return outputs


def enrichment_stream(spark: SparkSession, root: str) -> DataFrame:
    """The comment table kept by the streaming job, which prints each new entity row as it comes."""
    return read_comment_table(spark, run_enrichment(spark, root, lexicon_scorer(lexicons(spark, root)), console=True))


def comment_sink(spark: SparkSession, root: str) -> DataFrame:
    """The stored comment table read back after a replay with a stop and restart."""
    return read_comment_table(spark, run_enrichment(spark, root, lexicon_scorer(lexicons(spark, root)), phases=2))


def entity_sink(spark: SparkSession, root: str) -> DataFrame:
    """The stored entity table read back after a replay with a stop and restart."""
    return read_entity_table(spark, run_enrichment(spark, root, lexicon_scorer(lexicons(spark, root)), phases=2))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that the streaming job could not key."""
    return read_quarantine(spark, run_enrichment(spark, root, lexicon_scorer(lexicons(spark, root))))


def stream_sentiment_windows(spark: SparkSession, root: str) -> DataFrame:
    """Comments per ingest window and sentiment label, as the stream's last micro-batch left them."""
    return read_window_counts(spark, run_enrichment(spark, root, lexicon_scorer(lexicons(spark, root))))


def stream_entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Comments and mean sentiment per entity, as the stream's last micro-batch left them."""
    return read_entity_counts(spark, run_enrichment(spark, root, lexicon_scorer(lexicons(spark, root))))


def console_sink(spark: SparkSession, root: str) -> DataFrame:
    """Print every new entity row in full while the stored topic is replayed; returns the rows printed."""
    return read_entity_table(spark, run_enrichment(spark, root, lexicon_scorer(lexicons(spark, root)), console=True))


def _file_sink_replay(spark: SparkSession, root: str, purpose: str, transform) -> DataFrame:
    work = new_work_dir(spark, purpose)
    out, checkpoint = f"{work}/out", f"{work}/_checkpoint"

    def phase(folder: str) -> None:
        stream = transform(_records_stream(spark, folder))
        writer = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        start_with_state(spark, writer.trigger(availableNow=True)).awaitTermination()

    replay(spark, root, work, phase)
    return spark.read.parquet(out)


def kafka_comment_source(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record exactly once, read as a capped stream from the earliest offset."""
    return _file_sink_replay(spark, root, "topic-source", lambda s: s)


def stream_dedup_by_id(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of each id across the whole stream; dedup state never expires."""
    def dedup(stream: DataFrame) -> DataFrame:
        parsed = topic_ops.parse_records(stream).where(F.col("id").isNotNull())
        return parsed.dropDuplicates(["id"]).select(*COMMENT_COLUMNS)
    return _file_sink_replay(spark, root, "dedup", dedup)


def stream_dedup_within_delay(spark: SparkSession, root: str, delay: str = "7 days") -> DataFrame:
    """Drop ids repeated within ``delay`` of ingest time; state older than that is dropped."""
    def dedup(stream: DataFrame) -> DataFrame:
        parsed = topic_ops.parse_records(stream).where(F.col("id").isNotNull())
        return (parsed.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["id"])
                .select(*COMMENT_COLUMNS))
    return _file_sink_replay(spark, root, "dedup-delay", dedup)


def stream_video_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per video of records and distinct ids, after a replay with a stop and restart."""
    work = new_work_dir(spark, "video-counts")
    replay(spark, root, work, lambda folder: video_counts.start_video_counts(
        _records_stream(spark, folder), f"{work}/totals", f"{work}/checkpoint").awaitTermination(), phases=2)
    return video_counts.read_video_counts(spark, f"{work}/totals")


def collector_status(spark: SparkSession, root: str, pages_per_file: int = 1_000) -> DataFrame:
    """The status of every video's collection after the stored pages were replayed as a stream."""
    work = new_work_dir(spark, "collector-status")
    topic_source.land_in_order(read_pages(spark, root), f"{work}/pages", ("fetched_at", "page_id"), pages_per_file)
    pages = spark.readStream.schema(THREAD_PAGE).option("maxFilesPerTrigger", 10).parquet(f"{work}/pages")
    status.start_collector_status(pages, read_table(spark, root, "seen_comments"), f"{work}/status", f"{work}/checkpoint").awaitTermination()
    return status.read_status(spark, f"{work}/status")


def undelivered_comments(spark: SparkSession, root: str) -> DataFrame:
    """Relayed comments that did not reach the topic in time, after both stored streams were replayed."""
    work = new_work_dir(spark, "delivery")
    events = read_table(spark, root, "relay_events")
    topic_source.land_in_order(events, f"{work}/events", ("received_at",), 5_000)
    topic_source.land_records(read_table(spark, root, "comment_records"), f"{work}/records")
    posts = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 10).parquet(f"{work}/events")
    delivery.start_delivery_check(posts, topic_source.topic_stream(spark, f"{work}/records"), f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    return delivery.read_undelivered(spark, f"{work}/changes")


# Expected-result SQL (DuckDB) for undelivered_comments, over the parsed topic as ``parsed``; used by the tests.
UNDELIVERED_SQL = """
WITH p AS (SELECT id, min(CAST(received_at AS TIMESTAMPTZ)) AS posted_at FROM relay_events
           WHERE http.method = 'POST' AND id IS NOT NULL GROUP BY id)
SELECT id, posted_at, posted_at + INTERVAL 10 MINUTE FROM p
WHERE NOT EXISTS (SELECT 1 FROM parsed t WHERE t.id = p.id
                  AND t.timestamp BETWEEN p.posted_at - INTERVAL 10 MINUTE AND p.posted_at + INTERVAL 10 MINUTE)
"""


def kafka_comment_sink(spark: SparkSession, root: str, topic: str = topic_source.DEFAULT_TOPIC) -> DataFrame:
    """Forwarded relay comments published as keyless JSON records, read back from the topic folder."""
    work = new_work_dir(spark, "publish")
    encoded = relay.comment_json_encode(relay.relay_forwarding(read_table(spark, root, "relay_events")))
    records = relay.topic_records(encoded, topic)
    topic_source.publish(records, record_folder=f"{work}/records", topic=topic)
    return topic_source.read_record_folder(spark, f"{work}/records").select("topic", "key", "value")
