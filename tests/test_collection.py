"""The live collection and the collector's status: stop and resume, failures, and agreement with the batch jobs."""

import os

from pyspark.sql import functions as F

from voxpop.operators.collector import ingest_running_count
from voxpop.operators.polling import next_page_requests
from voxpop.plans.collector import read_pages
from voxpop.schemas import THREAD_PAGE
from voxpop.sources import topic as topic_source
from voxpop.sources.tables import read_table
from voxpop.streaming import status
from voxpop.streaming.collection import CollectionOutputs, collect_until_finished, read_collected, start_live_collection

SIZES = {"empty": 0, "short": 2, "long": 11}


def page_service(folder):
    """A made-up service with three comments to a page; the second page of "long" fails when first asked for."""
    def factory():
        def fetch(video_id, token):
            page = int(token or 0)
            with open(f"{folder}/asked", "a") as log:
                log.write(f"{video_id} {page}\n")
            if (video_id, page) == ("long", 1) and not os.path.exists(f"{folder}/failed"):
                open(f"{folder}/failed", "w").close()
                raise ConnectionError("try again")
            numbers = range(3 * page, min(3 * page + 3, SIZES[video_id]))
            items = [{"id": f"{video_id}-{n}", "snippet": {"topLevelComment": {"snippet": {
                "authorDisplayName": "@a", "textDisplay": "a &amp; <b>b</b>", "publishedAt": "2026-01-01T00:00:00Z", "likeCount": n}}}} for n in numbers]
            return {"items": items, "nextPageToken": str(page + 1) if 3 * page + 3 < SIZES[video_id] else None}
        return fetch
    return factory


def test_collection_stops_and_resumes(spark, scratch):
    spark.createDataFrame([(v,) for v in [*SIZES, "long", None]], "video_id string").write.parquet(f"{scratch}/requests")
    outputs = CollectionOutputs(f"{scratch}/collected", f"{scratch}/checkpoint")

    def start():
        requests = spark.readStream.schema("video_id string").parquet(f"{scratch}/requests")
        return start_live_collection(requests, page_service(scratch), outputs, pages_per_turn=2, retry_seconds=0.5, one_turn=True)

    start().awaitTermination()
    assert {r.video_id for r in spark.read.parquet(outputs.folder("finished")).collect()} == {"empty", "short"}
    collect_until_finished(start, spark, outputs, 3)
    got = read_collected(spark, outputs).collect()
    assert sorted((r.video_id, r.page, r.position, r.id) for r in got) == sorted(
        (v, n // 3 + 1, n % 3, f"{v}-{n}") for v, size in SIZES.items() for n in range(size))
    assert {r.text for r in got} == {"a & b"}
    published = topic_source.read_record_folder(spark, f"{outputs.folder('records')}/*")
    assert published.select(F.get_json_object(F.col("value").cast("string"), "$.id")).distinct().count() == published.count() == len(got)
    asked = open(f"{scratch}/asked").read().split("\n")
    assert asked.count("long 1") >= 2 and asked.count("short 0") == 1


def test_status_equals_the_batch_jobs(spark, small, scratch):
    pages, seen = read_pages(spark, small), read_table(spark, small, "seen_comments")
    topic_source.land_in_order(pages, f"{scratch}/pages", ("fetched_at", "page_id"), 3)
    for _ in range(2):  # the second run finds nothing new and keeps every status
        stream = spark.readStream.schema(THREAD_PAGE).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/pages")
        status.start_collector_status(stream, seen, f"{scratch}/status", f"{scratch}/checkpoint").awaitTermination()
    got = {r.video_id: r for r in status.read_status(spark, f"{scratch}/status").collect()}

    watched = pages.groupBy("video_id").agg(F.min("fetched_at").alias("first_requested_at"))
    due = {r.video_id: (r.state, r.page_token, r.due_at) for r in next_page_requests(watched, pages).collect()}
    assert {v: (r.state, r.page_token, r.due_at) for v, r in got.items()} == due
    counts = ingest_running_count(pages, seen).groupBy("video_id").agg(F.count(F.lit(1)).alias("n"), F.max("running_total").alias("total"))
    assert {v: (r.pages, r.comments) for v, r in got.items()} == {r.video_id: (r.n, r.total) for r in counts.collect()}

    fetched = {}
    for r in pages.select("video_id", "fetched_at", F.col("items").isNull().alias("failed")).orderBy("fetched_at", "page_id").collect():
        fetched.setdefault(r.video_id, []).append((r.fetched_at.timestamp(), 600 if r.failed else 30))
    now = max(t for times in fetched.values() for t, _ in times)
    for video, times in fetched.items():
        after = [t for t, _ in times[1:]] + [float("inf")]
        stalls = [t + pause + 86_400 < min(later, now + 1e-7) for (t, pause), later in zip(times, after)]
        assert (got[video].stalls, got[video].overdue) == (sum(stalls), stalls[-1])
    alarms = {(r.video_id, r.pages) for r in status.read_alarms(spark, f"{scratch}/status").collect()}
    assert {v for v, r in got.items() if r.overdue and r.due_at.timestamp() + 86_400 + 7_200 < now} <= {v for v, _ in alarms}
