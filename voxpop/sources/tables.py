"""Stored input tables, one Parquet dataset per table name under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "thread_pages", "relay_events", "comment_records", "seen_comments", "watch_urls",
    "comment_ratings", "sentiment_terms", "entity_terms", "emotion_terms",
)


def table_path(root: str, name: str) -> str:
    if "://" in root:
        return f"{root.rstrip('/')}/{name}.parquet"
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
