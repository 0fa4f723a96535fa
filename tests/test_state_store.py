"""Streams with state run in any session, also in one that names no state store of its own."""

import os

import pytest

from voxpop.session import MIN_STATE_PARTITIONS, start_with_state
from voxpop.streaming import jobs
from voxpop.streaming.collection import CollectionOutputs, read_collected, start_live_collection

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DEFAULT = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@pytest.fixture
def plain(spark):
    """The session with Spark's default state store."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, DEFAULT)
    yield spark
    spark.conf.set(PROVIDER, before)


@pytest.fixture
def bare(plain, scratch):
    """Python workers that have PySpark, pandas and pyarrow, but no protobuf."""
    os.makedirs(f"{scratch}/without/google")
    with open(f"{scratch}/without/google/__init__.py", "w") as package:
        package.write("raise ImportError('no protobuf here')")
    plain.sparkContext.environment["PYTHONPATH"] = f"{scratch}/without"
    yield plain
    del plain.sparkContext.environment["PYTHONPATH"]


def test_video_counts_need_no_protobuf(bare, small):
    assert jobs.stream_video_counts(bare, small).count() > 0


def test_undelivered_comments_need_no_protobuf(bare, small):
    assert jobs.undelivered_comments(bare, small).count() > 0


def test_collector_status_needs_no_protobuf(bare, small):
    assert jobs.collector_status(bare, small).count() > 0


def test_video_counts(plain, small):
    assert jobs.stream_video_counts(plain, small).count() > 0
    assert plain.conf.get(PROVIDER) == DEFAULT


def test_collector_status(plain, small):
    assert jobs.collector_status(plain, small).count() > 0


def test_undelivered_comments(plain, small):
    assert jobs.undelivered_comments(plain, small).columns == ["id", "posted_at", "due_at"]


def test_live_collection_needs_no_protobuf(bare, scratch):
    test_live_collection(bare, scratch)


def test_live_collection(plain, scratch):
    def service():  # made-up: every video has one page with one comment
        return lambda video_id, token: {"items": [{"id": f"{video_id}-1"}]}

    plain.createDataFrame([("a",), ("b",)], "video_id string").write.parquet(f"{scratch}/requests")
    outputs = CollectionOutputs(f"{scratch}/collected", f"{scratch}/checkpoint")
    requests = plain.readStream.schema("video_id string").parquet(f"{scratch}/requests")
    start_live_collection(requests, service, outputs, one_turn=True).awaitTermination()
    assert sorted(r.id for r in read_collected(plain, outputs).collect()) == ["a-1", "b-1"]


def test_state_has_no_more_partitions_than_cores(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        spark.range(3).write.parquet(f"{scratch}/in")
        counts = spark.readStream.schema("id bigint").parquet(f"{scratch}/in").groupBy("id").count()
        writer = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{scratch}/checkpoint")
        start_with_state(spark, writer.trigger(availableNow=True)).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    states = [name for name in os.listdir(f"{scratch}/checkpoint/state/0") if name.isdigit()]
    assert len(states) == max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
