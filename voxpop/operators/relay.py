"""The relay: keep posted comments, strip transport fields, encode for the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.schemas import COMMENT_FIELDS, TRANSPORT_FIELDS


def post_only_filter(events: DataFrame) -> DataFrame:
    """Events whose HTTP method is exactly 'POST'; any other method or NULL is dropped."""
    return events.where(F.col("http.method") == F.lit("POST"))


def drop_transport_fields(events: DataFrame) -> DataFrame:
    """Every event without the relay's transport fields; absent names are ignored."""
    return events.drop(*TRANSPORT_FIELDS)


def relay_forwarding(events: DataFrame) -> DataFrame:
    """Posted comment events without transport fields, one row per event (no dedup)."""
    return drop_transport_fields(post_only_filter(events))


def comment_json(columns=COMMENT_FIELDS):
    """Column: the comment as one JSON object with all seven keys; NULL becomes JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def comment_json_encode(comments: DataFrame) -> DataFrame:
    """Each comment as one JSON object with all seven keys; NULL becomes JSON null."""
    return comments.select(comment_json().alias("value"))


def topic_records(encoded: DataFrame, topic: str) -> DataFrame:
    """Encoded comments as keyless topic records (topic, key, value)."""
    return encoded.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                          F.encode(F.col("value"), "UTF-8").alias("value"))
