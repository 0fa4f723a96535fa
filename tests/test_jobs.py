"""Side-effecting jobs: the collector publishes each id once across reruns; the relay round-trips."""

import os

import pytest
from pyspark.sql import functions as F

from voxpop.operators import relay, topic as topic_ops
from voxpop.plans import collector
from voxpop.plans.jobs import CollectorOutputs, run_collection, run_relay, write_registry
from voxpop.schemas import COMMENT
from voxpop.sources import topic as topic_source


def published(spark, outputs):
    return topic_ops.parse_records(topic_source.read_record_folder(spark, outputs.folder("records")))


def test_collection_publishes_each_id_once(spark, small, scratch):
    outputs = CollectorOutputs(scratch)
    run_collection(spark, small, outputs, "1")
    first = published(spark, outputs).count()
    assert first == collector.comment_collection(spark, small).count()
    run_collection(spark, small, outputs, "2")  # a rerun finds everything published already
    assert published(spark, outputs).count() == first == published(spark, outputs).select("id").distinct().count()
    assert spark.read.parquet(outputs.folder("seen") + "/run=2").count() == 0


@pytest.mark.parametrize("stops_before", ["publish", "seen"])
def test_a_stopped_collection_is_finished_by_the_next(spark, small, scratch, monkeypatch, stops_before):
    outputs, publish = CollectorOutputs(scratch), topic_source.publish

    def stop(*args, **kwargs):
        if stops_before == "seen":
            publish(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(topic_source, "publish", stop)
        run_collection(spark, small, outputs, "1")
    run_collection(spark, small, outputs, "2")
    expected = collector.comment_collection(spark, small).select("id")
    ids = published(spark, outputs).select("id")
    assert ids.count() == expected.count() and ids.exceptAll(expected).count() == 0


def test_relay_round_trip(spark, small, scratch, capsys):
    folder = os.path.join(scratch, "topic")
    run_relay(spark, small, folder)
    back = topic_source.read_record_folder(spark, folder)
    decoded = back.select(F.from_json(F.col("value").cast("string"), COMMENT).alias("c")).select("c.*")
    forwarded = relay.relay_forwarding(spark.read.parquet(f"{small}/relay_events.parquet"))
    assert decoded.exceptAll(forwarded.select(*decoded.columns)).count() == 0
    assert forwarded.select(*decoded.columns).exceptAll(decoded).count() == 0
    assert back.where(F.col("key").isNotNull()).count() == 0
    assert sum(line.startswith("{") for line in capsys.readouterr().out.splitlines()) == forwarded.count()


def test_registry_written(spark, small, scratch):
    write_registry(spark, small, scratch)
    videos = write_registry(spark, small, scratch)
    assert videos.count() == videos.select("video_id").distinct().count() > 0


def test_seen_set_versions_keep_ids(spark, small, scratch):
    from voxpop.plans.jobs import update_seen_set
    first = update_seen_set(spark, small, scratch)
    second = update_seen_set(spark, small, scratch)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    seen = spark.read.parquet(f"{small}/seen_comments.parquet").select("comment_id").distinct()
    assert seen.join(first, "comment_id", "left_anti").count() == 0


def test_merge_first_deliveries_equals_dedup(spark, small, scratch):
    from voxpop.plans.jobs import merge_first_deliveries
    records = spark.read.parquet(f"{small}/comment_records.parquet")
    cut = F.to_timestamp(F.lit("2026-04-01T00:00:00Z"))
    table = f"{scratch}/table"
    merge_first_deliveries(spark, table, records.where(F.col("timestamp") < cut), "a")
    merge_first_deliveries(spark, table, records.where(F.col("timestamp") >= cut), "b")
    merged = merge_first_deliveries(spark, table, records.where(F.col("timestamp") >= cut), "b")
    whole = topic_ops.dedup_by_id(records)
    assert merged.select(*whole.columns).exceptAll(whole).count() == 0
    assert whole.exceptAll(merged.select(*whole.columns)).count() == 0


def test_backfill_writes_both_tables(spark, small, scratch):
    from voxpop.plans import enrichment
    from voxpop.plans.jobs import run_backfill
    paths = run_backfill(spark, small, scratch)
    comments = spark.read.parquet(paths["comments"])
    expected = enrichment.enrichment_backfill(spark, small)
    assert comments.exceptAll(expected).count() == 0 and expected.exceptAll(comments).count() == 0
    entities = spark.read.parquet(paths["entities"])
    assert entities.count() == enrichment.entity_backfill(spark, small).count()
    assert spark.read.parquet(paths["quarantine"]).where(F.col("reason").isNull()).count() == 0


def test_watched_videos_are_analysed_once(spark, small, scratch):
    from voxpop.functions.text import clean_display_text
    from voxpop.operators.registry import video_registry
    from voxpop.plans import enrichment
    from voxpop.plans.collector import comment_flatten
    from voxpop.plans.jobs import analyse_watched_videos

    comments, entities = analyse_watched_videos(spark, small, f"{scratch}/out")
    watched = {r.video_id for r in video_registry(spark.read.parquet(f"{small}/watch_urls.parquet")).collect()}
    want = {}
    cleaned = comment_flatten(spark, small).withColumn("text", clean_display_text(F.col("text")))
    for r in sorted(cleaned.collect(), key=lambda r: (r.fetched_at, r.page_id, r.position)):
        if r.video_id in watched:
            want.setdefault(r.id, (r.video_id, r.author, r.text, r.like_count, r.fetched_at))
    got = {r.id: (r.video_id, r.author, r.text, r.like_count, r.timestamp) for r in comments.collect()}
    assert want and got == want and comments.count() == len(want)

    scores = ["sentiment_score", "sentiment_label", "filtered_tokens", "most_relevant_emotion", "error"]
    elsewhere = enrichment.enrichment_backfill(spark, small).select("text", *scores).distinct()
    shared = comments.join(elsewhere.select("text"), "text", "left_semi").select("text", *scores)
    assert shared.count() > 0 and shared.subtract(elsewhere).count() == 0
    again, entities_again = analyse_watched_videos(spark, small, f"{scratch}/out")
    assert again.exceptAll(comments).count() == 0 and again.count() == len(want)
    assert entities.count() > 0 and entities_again.exceptAll(entities).count() == 0
