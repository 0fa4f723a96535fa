"""Streaming jobs: first deliveries across micro-batches, restarts, caps, and stream = batch."""

import datetime as dt
import json
import threading

from pyspark.sql import functions as F

from voxpop.functions.lexicon import load_lexicons
from voxpop.operators import views
from voxpop.operators.topic import dedup_by_id, parse_records
from voxpop.schemas import TOPIC_RECORD
from voxpop.sources import topic as topic_source
from voxpop.sources.tables import read_table
from voxpop.streaming import jobs

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def comment(cid, text, likes=0):
    # Made-up comment payload for the test.
    return json.dumps({"type": "comment", "id": cid, "published_at": "2026-02-01T11:00:00Z", "author": "@a",
                       "text": text, "like_count": likes, "video_id": "v1"})


def records(spark, rows):
    data = [("video-comments", part, off, T0 + dt.timedelta(minutes=minute), 1, None,
             None if value is None else value.encode()) for part, off, minute, value in rows]
    return spark.createDataFrame(data, TOPIC_RECORD)


def lexicons(spark):
    return load_lexicons(
        spark.createDataFrame([("good", 80), ("bad", -80)], "term string, weight int"),
        spark.createDataFrame([("zorb", "Zorb", "PERSON")], "term string, name string, type string"),
        spark.createDataFrame([("yay", "joy")], "term string, emotion string"))


def test_stream_equals_batch(spark, small):
    streamed = jobs.comment_sink(spark, small)  # with a stop and restart
    lex = jobs.lexicons(spark, small)
    batch = views.conform_to_mapping(views.enrich(
        dedup_by_id(spark.read.parquet(f"{small}/comment_records.parquet")), lex, entities=False)
        .select(*streamed.columns))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    ids = [r.id for r in streamed.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_source_caps_records_per_trigger(spark, scratch):
    rows = [(p, o, o, comment(f"c{p}-{o}", "good")) for p in range(2) for o in range(50)]
    folder = f"{scratch}/records"
    topic_source.land_records(records(spark, rows), folder, records_per_file=10)
    stream = topic_source.topic_stream(spark, folder, max_records_per_trigger=30, records_per_file=10)
    query = (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    query.awaitTermination()
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert max(sizes) <= 30 and sum(sizes) == 100
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 100 and out.select("partition", "offset").distinct().count() == 100


def test_landed_files_are_full(spark, scratch):
    """Files that are half empty would be read in twice as many micro-batches."""
    topic_source.land_records(records(spark, [(0, o, o, comment(f"c{o}", "good")) for o in range(4000)]), f"{scratch}/records", records_per_file=50)
    files = spark.read.parquet(f"{scratch}/records").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) <= 50 and len(files) <= 90  # 80 full ones would hold them


def test_stream_dedup_keeps_one_row_per_id(spark, small):
    out = jobs.stream_dedup_by_id(spark, small)
    assert out.count() == out.select("id").distinct().count()
    assert out.count() == dedup_by_id(spark.read.parquet(f"{small}/comment_records.parquet")).count()


def test_running_totals_per_video(spark, small):
    """After a stop and restart the totals are those of the whole topic, records without a video included."""
    parsed = parse_records(read_table(spark, small, "comment_records"))
    want = parsed.groupBy("video_id").agg(F.count(F.lit(1)), F.count_distinct("id"), F.max("timestamp")).collect()
    got = jobs.stream_video_counts(spark, small).collect()
    assert any(r.video_id is None for r in got) and sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, want)))
