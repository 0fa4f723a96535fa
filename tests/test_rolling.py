"""The audience of the last days: error bounds, and refreshes day by day."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from voxpop.operators import rolling
from voxpop.operators.reports import utc_day
from voxpop.plans.tables import first_deliveries


def check(got, comments):
    """Every row against the exact numbers, within 5 % of the people and 1 % of the median's position."""
    by_video = {}
    for c in comments:
        by_video.setdefault(c.video_id, []).append(c)
    assert {(r.video_id, r.day) for r in got} == {(c.video_id, c.day) for c in comments} and len(got) == len({(r.video_id, r.day) for r in got})
    for r in got:
        window = [c for c in by_video[r.video_id] if r.day - dt.timedelta(27) <= c.day <= r.day]
        people, likes = len({c.author for c in window} - {None}), sorted(c.like_count for c in window if c.like_count is not None)
        assert r.comments == len(window) and abs(r.commenters - people) <= 0.05 * people
        if not likes:
            assert r.median_likes is None
            continue
        first, last, middle = bisect_left(likes, r.median_likes) + 1, bisect_right(likes, r.median_likes), math.ceil(len(likes) / 2)
        assert first <= last and first - 0.01 * len(likes) <= middle <= last + 0.01 * len(likes)


def test_bounds_hold_and_refreshes_read_new_days_only(spark, medium, scratch):
    first_deliveries(spark, medium).where("published_at is not null").select(
        "video_id", "published_at", utc_day(F.col("published_at")).alias("day"), "author", "like_count").write.parquet(f"{scratch}/comments")
    comments = spark.read.parquet(f"{scratch}/comments")
    rows = comments.collect()
    days = sorted({r.day for r in rows})
    early, late = days[len(days) // 3], days[len(days) // 2]
    # the second refresh corrects some days of the first, which had only a part of their comments
    rolling.store_summaries(comments.where((F.col("day") < late) & ((F.col("day") < early) | (F.col("like_count") > 3))), f"{scratch}/summaries", 0)
    rolling.store_summaries(comments.where(F.col("day") >= early), f"{scratch}/summaries", 1)
    check(rolling.rolling_audience(spark, f"{scratch}/summaries").collect(), rows)


def test_nobody_signed_and_nothing_liked(spark, scratch):
    rows = [(None, dt.datetime(2026, 1, d, 12), None, None) for d in (1, 1, 9)] + [("v", dt.datetime(2026, 1, 5), "a", n) for n in (4, 1, 3, 2)]
    comments = spark.createDataFrame(rows, "video_id string, published_at timestamp, author string, like_count int")
    rolling.store_summaries(comments, scratch + "/s", 0)
    check(rolling.rolling_audience(spark, scratch + "/s").collect(), comments.withColumn("day", utc_day(F.col("published_at"))).collect())
