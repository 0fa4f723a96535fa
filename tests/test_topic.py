"""Topic operators: decoding, permissive parsing, first deliveries and merges."""

import datetime as dt
import json

from pyspark.sql import functions as F

from voxpop.operators import topic, views
from voxpop.operators.running import running_sum
from voxpop.schemas import TOPIC_RECORD

T0 = dt.datetime(2026, 1, 1)


def records(spark, payloads):
    rows = []
    for i, (p, minutes, part) in enumerate(payloads):
        value = p.encode() if isinstance(p, str) else p
        rows.append(("video-comments", part, i, T0 + dt.timedelta(minutes=minutes), 1, None, value))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_parse_is_permissive(spark):
    # Made-up payloads for the test, several deliberately malformed.
    payloads = ['{"id":"a","like_count":3,"Text":"x","extra":1}', '{"id":"b","like_count":"3"}',
                '{"id":"c","like_count":1.5}', '{"id":"d","like_count":3000000000}', "not json", "", "null",
                '[{"id":"e"}]', '{"id":"f"', None, '{"id":null,"text":"t"}']
    rows = topic.comment_json_parse(records(spark, [(p, 0, 0) for p in payloads])).collect()
    got = [(r.id, r.like_count, r.text, r.corrupt) for r in rows]
    assert got == [("a", 3, None, None), ("b", None, None, payloads[1]), ("c", None, None, payloads[2]),
                   ("d", None, None, payloads[3]), (None, None, None, "not json"), (None, None, None, ""),
                   (None, None, None, "null"), (None, None, None, payloads[7]), (None, None, None, payloads[8]),
                   (None, None, None, None), (None, None, "t", None)]
    quarantine = topic.quarantined_records(records(spark, [(p, 0, 0) for p in payloads])).collect()
    reasons = {r.payload: r.reason for r in quarantine}
    assert reasons['{"id":null,"text":"t"}'] == "missing id" and reasons["not json"] == "not an object"
    assert reasons[""] == "not an object" and len(quarantine) == 7


def test_only_whole_json_objects_count(spark):
    # Made-up payloads that are nearly JSON objects.
    near = ['{"id":"a"} junk', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'q'}", '{"id":"a"}]} x', "{id:1}",
            '{"id":"a","like_count":NaN}']
    rows = topic.comment_json_parse(records(spark, [(p, 0, 0) for p in near])).collect()
    assert [(r.id, r.corrupt) for r in rows] == [(None, p) for p in near]
    repeated = '{"id":"a","text":"t","like_count":1,"like_count":"3"}'
    row = topic.comment_json_parse(records(spark, [(repeated, 0, 0)])).first()
    assert (row.id, row.text) == ("a", "t")


def test_payload_is_parsed_once(spark):
    plan = topic.dedup_by_id(records(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_first_deliveries_keep_their_partitioning(spark):
    again = topic.dedup_by_id(records(spark, [])).groupBy("id").count()
    assert again._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_dates_end_where_the_text_ends(spark):
    dates = spark.createDataFrame([("2026-03-04T12:00:00Z\n",), ("2026-03-04\n",), ("2026-03-04T12:00:00Z",)], "d string")
    got = [r[0] is None for r in dates.select(views.published_instant(F.col("d"))).collect()]
    assert got == [True, True, False]


def test_invalid_utf8_is_replaced(spark):
    # A made-up payload with a deliberately invalid UTF-8 byte.
    rows = topic.envelope_decode(records(spark, [(b'{"id":"\xff"}', 0, 0)])).collect()
    assert rows[0].value == b'{"id":"\xff"}'.decode("utf-8", errors="replace")


def test_first_delivery_wins(spark):
    # Made-up comment records for the test.
    c = lambda likes, text: json.dumps({"type": "comment", "id": "x", "like_count": likes, "text": text})
    recs = records(spark, [(c(9, "edit"), 60, 0), (c(1, "orig"), 0, 1), (c(5, "mid"), 0, 2)])
    got = topic.dedup_by_id(recs).collect()
    assert [(r.id, r.like_count, r.text) for r in got] == [("x", 1, "orig")]
    red = topic.redelivered_comments(recs).collect()[0]
    assert (red.deliveries, red.first_like_count, red.max_like_count) == (3, 1, 9)


def test_merge_equals_dedup_over_all(spark, medium):
    recs = spark.read.parquet(f"{medium}/comment_records.parquet")
    cut = F.to_timestamp(F.lit("2026-03-01T00:00:00Z"))
    merged = topic.comment_merge(topic.dedup_by_id(recs.where(F.col("timestamp") < cut)),
                                 recs.where(F.col("timestamp") >= cut))
    whole = topic.dedup_by_id(recs)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_values_at_ranks_matches_sorting(spark, monkeypatch):
    import voxpop.operators.quantiles as q
    monkeypatch.setattr(q, "FINAL_ROWS", 7)
    rows = [("hot", float(v % 37) + (v % 3) * 0.25) for v in range(400)] + [("cold", 1.0), ("cold", -2.0)] + \
           [(None, float(v)) for v in range(10)]
    vals = spark.createDataFrame(rows, "g string, v double")
    targets = spark.createDataFrame([("hot", "a", 1), ("hot", "b", 200), ("hot", "c", 400), ("cold", "a", 2),
                                     (None, "a", 5)], "g string, target string, rank long")
    got = {(r.g, r.target): r.value for r in q.values_at_ranks(vals, ["g"], "v", targets, bins=4).collect()}
    hot = sorted(v for g, v in rows if g == "hot")
    assert got == {("hot", "a"): hot[0], ("hot", "b"): hot[199], ("hot", "c"): hot[399], ("cold", "a"): 1.0,
                   (None, "a"): 4.0}


def test_running_sum_matches_window(spark):
    rows = [("v1" if i % 3 else "v2", i, i % 5, i % 4) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, o int, chunk int, x int")
    got = {r.o: r.total for r in running_sum(df, ["g"], ["o"], "x", "total", F.floor(F.col("o") / 7)).collect()}
    expected = {}
    for g in ("v1", "v2"):
        acc = 0
        for o, x in sorted((o, x) for gg, o, _, x in rows if gg == g):
            acc += x
            expected[o] = acc
    assert got == expected


def _python_parse(value: bytes | None):
    """Brute-force reading of one payload: fields of a JSON object, strictly typed."""
    fields = ("type", "id", "published_at", "author", "text", "like_count", "video_id")
    if value is None:
        return dict.fromkeys(fields)
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return dict.fromkeys(fields)
    if not isinstance(obj, dict):
        return dict.fromkeys(fields)
    out = {}
    for f in fields:
        v = obj.get(f)
        if f == "like_count":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** 31 <= v < 2 ** 31
            out[f] = v if ok else None
        else:
            out[f] = v if isinstance(v, str) else (None if v is None else "<other>")
    return out


def test_dedup_matches_brute_force(spark, data_dir):
    import os
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        if not os.path.isdir(folder):
            continue
        recs = spark.read.parquet(f"{folder}/comment_records.parquet")
        best = {}
        for r in recs.collect():
            parsed = _python_parse(r.value)
            if parsed["id"] is None or parsed["id"] == "<other>":
                continue
            key = (r.timestamp, r.partition, r.offset)
            if parsed["id"] not in best or key < best[parsed["id"]][0]:
                best[parsed["id"]] = (key, parsed)
        got = {r.id: r for r in topic.dedup_by_id(recs).collect()}
        assert set(got) >= set(best)
        for cid, (key, parsed) in best.items():
            row = got[cid]
            assert row.timestamp == key[0]
            for f, v in parsed.items():
                if v != "<other>":
                    assert row[f] == v, (cid, f)
