"""Jobs with side effects: the collector run and the relay run.

Both publish to the comment topic: to a Kafka broker, or to a record folder
offline.  The collector first stores what it is about to publish, then
publishes it, then marks it as seen.  A run that stopped in between is
finished by the next one, so no id is lost; offline, none is repeated either,
and against a broker only a run that stopped while sending repeats ids, which
readers drop as redeliveries.  Each run writes folders named by its run id.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.operators import collector as ops
from voxpop.operators import relay, topic as topic_ops
from voxpop.operators.registry import rejected_requests, video_registry
from voxpop.plans.collector import read_pages
from voxpop.session import new_work_dir
from voxpop.sources import topic as topic_source
from voxpop.sources.console import print_rows
from voxpop.sources.tables import read_table


@dataclass(frozen=True)
class CollectorOutputs:
    root: str

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)


def _complete(spark: SparkSession, path: str) -> bool:
    return _exists(spark, f"{path}/_SUCCESS")


def _finish_run(spark: SparkSession, outputs: CollectorOutputs, run: str, bootstrap_servers: str | None, topic: str) -> None:
    """Publish a stored run and mark its ids as seen, leaving out what was done before."""
    fresh = spark.read.parquet(f"{outputs.folder('outbox')}/{run}")
    if bootstrap_servers or not _complete(spark, f"{outputs.folder('records')}/{run}"):
        encoded = fresh.select(F.lit(None).cast("binary").alias("key"), F.encode(relay.comment_json(), "UTF-8").alias("value"))
        topic_source.publish(encoded, record_folder=f"{outputs.folder('records')}/{run}", bootstrap_servers=bootstrap_servers, topic=topic)
    seen = fresh.select(F.col("id").alias("comment_id"), "video_id", F.current_timestamp().alias("seen_at"))
    seen.write.mode("append").parquet(f"{outputs.folder('seen')}/{run}")


def _complete_runs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the runs that were written to ``folder`` as a whole."""
    if not _exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted(s.getPath().getName() for s in fs.listStatus(path))
    return [r for r in runs if _complete(spark, f"{folder}/{r}")]


def _unfinished_runs(spark: SparkSession, outputs: CollectorOutputs) -> list[str]:
    """Stored runs whose ids are not all marked as seen."""
    return [r for r in _complete_runs(spark, outputs.folder("outbox")) if not _complete(spark, f"{outputs.folder('seen')}/{r}")]


def run_collection(spark: SparkSession, root: str, outputs: CollectorOutputs, run_id: str, *,
                   bootstrap_servers: str | None = None, topic: str = topic_source.DEFAULT_TOPIC) -> DataFrame:
    """Publish new, clean comments from the stored pages; returns the per-page counts of this run.

    Writes, under ``run=<id>``: ``outbox`` (the comments to publish), ``records``
    (the topic offline), ``seen`` (ids published, with video and time),
    ``quarantine`` (rejected items with the names of missing fields) and ``counts``.
    Records have no key, so a busy video spreads over the topic's partitions.
    """
    for run in _unfinished_runs(spark, outputs):
        _finish_run(spark, outputs, run, bootstrap_servers, topic)
    pages = read_pages(spark, root)
    seen = read_table(spark, root, "seen_comments").select("comment_id")
    if _exists(spark, outputs.folder("seen")):
        seen = seen.unionByName(spark.read.schema("comment_id string").parquet(outputs.folder("seen")).select("comment_id"))
    run = f"run={run_id}"
    ops.ingest_running_count(pages, seen).write.parquet(f"{outputs.folder('counts')}/{run}")
    ops.required_field_split(pages).where(~F.col("accepted")).write.parquet(f"{outputs.folder('quarantine')}/{run}")
    ops.collect_new_comments(pages, seen).write.parquet(f"{outputs.folder('outbox')}/{run}")
    _finish_run(spark, outputs, run, bootstrap_servers, topic)
    return spark.read.parquet(f"{outputs.folder('counts')}/{run}")


def write_registry(spark: SparkSession, root: str, registry_folder: str) -> DataFrame:
    """Write the watch list the collector reads, and the requests that name no video, as a new version."""
    requests = read_table(spark, root, "watch_urls")
    latest = _latest_version(spark, f"{registry_folder}/videos")
    version = f"version={0 if latest is None else latest + 1}"
    rejected_requests(requests).write.mode("append").parquet(f"{registry_folder}/rejected/{version}")
    video_registry(requests).write.parquet(f"{registry_folder}/videos/{version}")
    return spark.read.parquet(f"{registry_folder}/videos/{version}")


def run_relay(spark: SparkSession, root: str, record_folder: str | None = None, *, bootstrap_servers: str | None = None,
              topic: str = topic_source.DEFAULT_TOPIC, echo: bool = True) -> None:
    """Forward posted comments to the topic as keyless JSON, echoing every event to the console."""
    forwarded = relay.relay_forwarding(read_table(spark, root, "relay_events"))
    if echo:
        print_rows(forwarded)
    topic_source.publish(relay.topic_records(relay.comment_json_encode(forwarded), topic), record_folder=record_folder,
                         bootstrap_servers=bootstrap_servers, topic=topic)


def _latest_version(spark: SparkSession, folder: str) -> int | None:
    if not _exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(hp)
                if s.getPath().getName().startswith("version=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(versions) if versions else None


def update_seen_set(spark: SparkSession, root: str, seen_folder: str) -> DataFrame:
    """Merge ids accepted from the stored pages into the stored seen set, as a new version.

    The first version starts from ``seen_comments``.  Earlier ids are never
    lost, and re-running with the same pages writes an identical version.
    """
    latest = _latest_version(spark, seen_folder)
    current = (read_table(spark, root, "seen_comments") if latest is None
               else spark.read.parquet(f"{seen_folder}/version={latest}"))
    merged = ops.seen_set_update(current, read_pages(spark, root))
    target = f"{seen_folder}/version={0 if latest is None else latest + 1}"
    merged.write.parquet(target)
    return spark.read.parquet(target)


def merge_first_deliveries(spark: SparkSession, table_folder: str, batch_records: DataFrame,
                           batch_name: str) -> DataFrame:
    """Insert the ids of a batch of topic records that the stored table lacks; existing rows stay.

    New rows land in ``part=<batch_name>``; re-applying a batch changes nothing.
    """
    if _complete(spark, f"{table_folder}/part={batch_name}"):
        return spark.read.parquet(table_folder).drop("part")
    fresh = topic_ops.first_deliveries(topic_ops.parse_records(batch_records))
    if _exists(spark, table_folder):
        existing = spark.read.parquet(table_folder)
        fresh = fresh.join(existing.select("id"), "id", "left_anti")
    fresh.write.mode("append").parquet(f"{table_folder}/part={batch_name}")
    return spark.read.parquet(table_folder).drop("part")


def run_backfill(spark: SparkSession, root: str, out_folder: str, table_format: str = "parquet") -> dict:
    """Rebuild the comment table, the entity table and the quarantine from the whole stored topic.

    Each comment is scored once: the enriched first deliveries are written
    first, and both tables are read from that write.  Returns the three
    output folders.
    """
    from voxpop.plans.enrichment import comment_table, enriched_first_deliveries, entity_table, lexicons

    records = read_table(spark, root, "comment_records")
    scored_folder = f"{out_folder}/_scored"
    first = topic_ops.dedup_by_id(records)
    enriched_first_deliveries(first, lexicons(spark, root)).write.parquet(scored_folder)
    scored = spark.read.parquet(scored_folder)
    paths = {name: f"{out_folder}/{name}" for name in ("comments", "entities", "quarantine")}
    comment_table(scored).write.format(table_format).save(paths["comments"])
    entity_table(scored).write.format(table_format).save(paths["entities"])
    topic_ops.quarantined_records(records).write.parquet(paths["quarantine"])
    return paths


def analyse_watched_videos(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The whole service in one job: score what was fetched for the watched videos; returns the comment and the entity table.

    A run scores the comments that earlier runs into ``folder`` have not, and
    stores them once, under a name of its own; both tables are read from all
    stored runs.  So a comment keeps the text and likes it was first stored
    with, and a run without new pages adds nothing.  A run that stopped halfway
    is not read; the next one does its work again.
    """
    from voxpop.plans.enrichment import comment_table, enriched_first_deliveries, entity_table, lexicons

    fetched = ops.watched_comments(video_registry(read_table(spark, root, "watch_urls")), read_pages(spark, root))
    stored = [f"{folder}/{run}" for run in _complete_runs(spark, folder)]
    if stored:
        fetched = fetched.join(spark.read.parquet(*stored).select("id"), "id", "left_anti").select(*fetched.columns)
    target = f"{folder}/run-{uuid.uuid4().hex}"
    enriched_first_deliveries(fetched, lexicons(spark, root)).write.parquet(target)
    scored = spark.read.parquet(*stored, target)
    return comment_table(scored), entity_table(scored)


def watched_video_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The comment table of the watched videos, from a first run over the stored requests and pages."""
    return analyse_watched_videos(spark, root, new_work_dir(spark, "watched-videos"))[0]
