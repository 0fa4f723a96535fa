"""Jobs compared with expected-result SQL run by DuckDB over the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from voxpop.plans import collector, ratings, watchlist

TABLES = ("thread_pages", "relay_events", "seen_comments", "comment_ratings")

CASES = {
    "thread_page_scan": (collector.thread_page_scan, collector.THREAD_PAGE_SCAN_SQL),
    "required_field_split": (collector.required_field_split, collector.REQUIRED_FIELD_SPLIT_SQL),
    "comment_flatten": (collector.comment_flatten, collector.COMMENT_FLATTEN_SQL),
    "new_comments_only": (collector.new_comments_only, collector.NEW_COMMENTS_ONLY_SQL),
    "like_growth": (collector.like_growth, collector.LIKE_GROWTH_SQL),
    "seen_set_update": (collector.seen_set_update, collector.SEEN_SET_UPDATE_SQL),
    "latest_comments": (collector.latest_comments, collector.LATEST_COMMENTS_SQL),
    "ingest_running_count": (collector.ingest_running_count, collector.INGEST_RUNNING_COUNT_SQL),
    "post_only_filter": (watchlist.post_only_filter, watchlist.POST_ONLY_FILTER_SQL),
    "drop_transport_fields": (watchlist.drop_transport_fields, watchlist.DROP_TRANSPORT_FIELDS_SQL),
    "relay_forwarding": (watchlist.relay_forwarding, watchlist.RELAY_FORWARDING_SQL),
    "rating_consensus": (ratings.rating_consensus, ratings.RATING_CONSENSUS_SQL),
}


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under the test data folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_oracle(spark, duck, folder, name):
    job, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in row) for row in job(spark, folder).collect())
    expected = Counter(tuple(_norm(v) for v in row) for row in duck.execute(sql).fetchall())
    assert got == expected
