"""Invariants of the enriched tables over the stored test tables."""

from pyspark.sql import functions as F

from voxpop.plans.enrichment import enrichment_backfill, entity_backfill
from voxpop.schemas import EMOTIONS


def test_enriched_table_invariants(spark, medium):
    comments = enrichment_backfill(spark, medium)
    total = comments.count()
    assert comments.select("id").distinct().count() == total
    bad = comments.where(
        (F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1) | (F.col("sentiment_magnitude") < 0)
        | (F.col("sentiment_score").isNull() != F.col("error").isNotNull()))
    assert bad.count() == 0
    emotion_sum = sum(F.col(e) for e in EMOTIONS)
    scored = comments.where(F.col("most_relevant_emotion").isNotNull())
    assert scored.where(F.abs(emotion_sum - 1.0) > 1e-9).count() == 0
    assert scored.where(F.least(*[F.col(e) for e in EMOTIONS]) < 0).count() == 0


def test_entity_rows_equal_array_lengths(spark, medium):
    from voxpop.plans.tables import scored_comments

    table = scored_comments(spark, medium, entities=True)
    expected = table.select(F.sum(F.coalesce(F.size("entities"), F.lit(0)))).first()[0]
    expected = max(expected or 0, 0)
    entities = entity_backfill(spark, medium)
    assert entities.count() == expected
    assert entities.where((F.col("entity_salience") <= 0) | (F.col("entity_salience") > 1)
                          | (F.col("entity_sentiment_score") < -1) | (F.col("entity_sentiment_score") > 1)).count() == 0
    assert entities.groupBy("id", "entity_name", "entity_type").count().where(F.col("count") > 1).count() == 0
