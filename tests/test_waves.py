"""Waves of comments against expected-result SQL, and kept current as late comments arrive."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from voxpop.operators import waves
from voxpop.plans.reports import COMMENT_WAVES_SQL
from voxpop.plans.tables import scored_comments

SCHEMA = "video_id string, published_at timestamp, author string, sentiment_score double"


def plain(rows):
    return sorted(str(tuple(v.timestamp() if isinstance(v, dt.datetime) else round(v, 9) if isinstance(v, float) else v for v in r)) for r in rows)


def test_waves_equal_sql_after_refreshes(spark, medium, scratch):
    scored_comments(spark, medium).select("id", "video_id", "published_at", "author", "sentiment_score").write.parquet(f"{scratch}/comments")
    comments = spark.read.parquet(f"{scratch}/comments")
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    db.execute(f"CREATE VIEW comments AS FROM '{scratch}/comments/*.parquet'")
    want = plain(db.execute(COMMENT_WAVES_SQL).fetchall())
    assert plain(waves.comment_waves(comments).collect()) == want
    late = F.crc32(F.col("id").cast("binary")) % 40 == 0  # a few comments of some videos come late
    first = comments.where(~late)
    waves.store_waves(first, first, f"{scratch}/waves", 0)
    waves.store_waves(comments.where(late), comments, f"{scratch}/waves", 1)
    assert plain(waves.read_waves(spark, f"{scratch}/waves").collect()) == want


def test_a_late_comment_joins_two_waves_over_midnight(spark, scratch):
    # Made-up comments around midnight; exactly one gap apart means two waves.
    at = [dt.datetime(2026, 1, 1, 23, 20), dt.datetime(2026, 1, 2, 0, 15), dt.datetime(2026, 1, 2, 0, 45)]
    rows = [("v", t, a, None) for t, a in zip(at, "aab")]
    comments = spark.createDataFrame(rows, SCHEMA)
    waves.store_waves(comments, comments, f"{scratch}/waves", 0)
    assert sorted(r.comments for r in waves.read_waves(spark, f"{scratch}/waves").collect()) == [1, 1, 1]
    late = spark.createDataFrame([("v", dt.datetime(2026, 1, 1, 23, 49), None, 0.5)], SCHEMA)
    waves.store_waves(late, comments.unionByName(late), f"{scratch}/waves", 1)
    got = sorted((r.comments, r.commenters, r.mean_score) for r in waves.read_waves(spark, f"{scratch}/waves").collect())
    assert got == [(1, 1, None), (3, 1, 0.5)]
