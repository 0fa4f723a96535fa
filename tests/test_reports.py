"""Reports over small hand-built comment and entity tables, checked against plain Python."""

import datetime as dt
from collections import defaultdict

from voxpop.operators import reports

T0 = dt.datetime(2026, 3, 2, 10, 30)  # a Monday


def entity_rows(spark):
    # Made-up entity-table rows for the test.
    rows = [
        ("a", "X", "PERSON", T0, 0.5), ("b", "X", "PERSON", T0 + dt.timedelta(days=6), -0.5),
        ("c", "X", "PERSON", T0 + dt.timedelta(days=7), 0.9), ("d", "Y", "OTHER", T0, 0.1),
        ("e", "X", "PERSON", None, 1.0),
    ]
    return spark.createDataFrame(rows, "id string, entity_name string, entity_type string, "
                                       "published_at timestamp, entity_sentiment_score double")


def test_entity_sentiment_shift(spark):
    got = {(r.entity_name, r.week_start): (r.comments, r.mean_sentiment, r.change)
           for r in reports.entity_sentiment_shift(entity_rows(spark)).collect()}
    monday, next_monday = T0.date(), T0.date() + dt.timedelta(days=7)
    assert got == {("X", monday): (2, 0.0, None), ("X", next_monday): (1, 0.9, 0.9),
                   ("Y", monday): (1, 0.1, None)}


def test_author_activity_by_hour(spark):
    # Made-up comment-table rows for the test.
    rows = [("v", "@a", T0, 0.2), ("v", "@a", T0 + dt.timedelta(days=1), 0.4), ("v", "@b", T0, None),
            (None, "@c", T0 + dt.timedelta(hours=3), 1.0), ("v", "@d", None, 0.0)]
    df = spark.createDataFrame(rows, "video_id string, author string, published_at timestamp, sentiment_score double")
    got = {(r.video_id, r.hour_of_day): (r.comments, r.authors, r.mean_score)
           for r in reports.author_activity_by_hour(df).collect()}
    expected = defaultdict(list)
    for video, author, ts, score in rows:
        if ts is not None:
            expected[(video, ts.hour)].append((author, score))
    assert set(got) == set(expected)
    for key, items in expected.items():
        scores = [s for _, s in items if s is not None]
        assert got[key][:2] == (len(items), len({a for a, _ in items}))
        assert abs(got[key][2] - sum(scores) / len(scores)) < 1e-12
