"""The comment and entity tables that reports read, scored from the stored topic.

A report can be given any comment or entity table, such as the ones that the
enrichment job keeps.  The jobs here score the topic's first deliveries as they
read them, with only the scorers that the report asks for, so a report always
shows the topic as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxpop.operators import topic, views
from voxpop.plans.enrichment import entity_table, lexicons
from voxpop.sources.tables import read_table


def first_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each comment's first delivery, typed as the output tables declare, not scored."""
    return views.conform_to_mapping(topic.dedup_by_id(read_table(spark, root, "comment_records")))


def scored_comments(spark: SparkSession, root: str, *, entities: bool = False, emotions: bool = False) -> DataFrame:
    """The comment table's rows with sentiment, and with entities or emotions where asked for."""
    lex = lexicons(spark, root, entities=entities, emotions=emotions)
    return views.enrich(first_deliveries(spark, root), lex, entities=entities, emotions=emotions)


def scored_entities(spark: SparkSession, root: str) -> DataFrame:
    """The entity table."""
    first = topic.dedup_by_id(read_table(spark, root, "comment_records"))
    return entity_table(views.enrich(first, lexicons(spark, root)))
