"""Watch-list and relay jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxpop.operators import registry, relay
from voxpop.sources.tables import read_table


def video_id_extract(spark: SparkSession, root: str) -> DataFrame:
    return registry.video_id_extract(read_table(spark, root, "watch_urls"))


def video_registry(spark: SparkSession, root: str) -> DataFrame:
    return registry.video_registry(read_table(spark, root, "watch_urls"))


def post_only_filter(spark: SparkSession, root: str) -> DataFrame:
    return relay.post_only_filter(read_table(spark, root, "relay_events"))


def drop_transport_fields(spark: SparkSession, root: str) -> DataFrame:
    return relay.drop_transport_fields(read_table(spark, root, "relay_events"))


def relay_forwarding(spark: SparkSession, root: str) -> DataFrame:
    return relay.relay_forwarding(read_table(spark, root, "relay_events"))


def comment_json_encode(spark: SparkSession, root: str) -> DataFrame:
    return relay.comment_json_encode(relay.relay_forwarding(read_table(spark, root, "relay_events")))


# Expected-result SQL (DuckDB) for the same results, used by the tests.
_TRANSPORT = "EXCLUDE (user_agent, event, url, http, received_at, host, log_version)"
POST_ONLY_FILTER_SQL = "SELECT * FROM relay_events WHERE http.method = 'POST'"
DROP_TRANSPORT_FIELDS_SQL = f"SELECT * {_TRANSPORT} FROM relay_events"
RELAY_FORWARDING_SQL = f"SELECT * {_TRANSPORT} FROM relay_events WHERE http.method = 'POST'"
