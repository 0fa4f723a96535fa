"""The delivery alarm: agreement with expected-result SQL, and each alarm once across a restart."""

import duckdb

from voxpop.operators.topic import parse_records
from voxpop.schemas import TOPIC_RECORD
from voxpop.sources import topic as topic_source
from voxpop.sources.tables import read_table
from voxpop.streaming import delivery
from voxpop.streaming.jobs import UNDELIVERED_SQL


def test_undelivered_equals_sql_and_alarms_come_once(spark, small, scratch):
    events, records = read_table(spark, small, "relay_events"), read_table(spark, small, "comment_records")
    middle = records.selectExpr("percentile_approx(unix_micros(timestamp), 0.5) as m").first().m
    for number, test in enumerate(("<", ">=")):  # the query stops after the first half and resumes
        topic_source.land_in_order(events.where(f"unix_micros(to_timestamp(received_at)) {test} {middle}"), f"{scratch}/events/half={number}", ("received_at",), 40)
        topic_source.land_records(records.where(f"unix_micros(timestamp) {test} {middle}"), f"{scratch}/records/half={number}", 100)
        posts = spark.readStream.schema(events.schema).parquet(f"{scratch}/events/*")
        topic = spark.readStream.schema(TOPIC_RECORD).parquet(f"{scratch}/records/*")
        delivery.start_delivery_check(posts, topic, f"{scratch}/changes", f"{scratch}/checkpoint").awaitTermination()
    got = {(r.id, r.posted_at.timestamp(), r.due_at.timestamp()) for r in delivery.read_undelivered(spark, f"{scratch}/changes").collect()}

    parse_records(records).select("id", "timestamp").write.parquet(f"{scratch}/parsed")
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    db.execute(f"CREATE VIEW relay_events AS FROM '{small}/relay_events.parquet'")
    db.execute(f"CREATE VIEW parsed AS FROM '{scratch}/parsed/*.parquet'")
    want = {(i, a.timestamp(), b.timestamp()) for i, a, b in db.execute(UNDELIVERED_SQL).fetchall()}
    assert want and got == want
    alarms = [r.id for r in delivery.read_delivery_alarms(spark, f"{scratch}/changes").collect()]
    assert len(alarms) == len(set(alarms)) and set(alarms) <= {i for i, *_ in want} and len(alarms) > len(want) / 2
