"""The per-comment and per-entity output tables, and their declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxpop.functions.lexicon import Lexicons
from voxpop.functions.text import default_stop_words, is_scoreable
from voxpop.functions.labels import sentiment_label
from voxpop.operators import scoring
from voxpop.schemas import COMMENT_TABLE_COLUMNS, ENTITY_TABLE_COLUMNS

# ISO-8601 date-times with 'T', optional fraction and a zone, or a bare date.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def published_instant(published_at: Column) -> Column:
    """published_at as a UTC timestamp; anything but ISO-8601 instants and bare dates gives NULL."""
    return (F.when(published_at.rlike(ISO_INSTANT), F.try_to_timestamp(published_at))
            .when(published_at.rlike(ISO_DATE),
                  F.try_to_timestamp(F.concat(published_at, F.lit("T00:00:00Z")))))


def conform_to_mapping(df: DataFrame) -> DataFrame:
    """Type comment fields as the output tables declare them; other columns pass through."""
    typed = {
        "published_at": published_instant(F.col("published_at")),
        "like_count": F.col("like_count").cast("int"),
        "timestamp": F.col("timestamp").cast("timestamp"),
    }
    return df.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in df.columns])


def enrich(first: DataFrame, lex: Lexicons, entities: bool = True, emotions: bool = True) -> DataFrame:
    """Score deduplicated comments once: sentiment, entities, tokens and emotions.

    Returns the comment-table columns, ``entities`` when asked for, and the
    sentiment evidence (sentiment_total, sentiment_absolute, sentiment_hits)
    that the rating classifiers learn from.  Without ``emotions`` their columns
    are left out.
    """
    scored = scoring.add_sentiment(scoring.annotate(first, lex))
    if entities:
        scored = scoring.add_entities(scored, lex)
    if emotions:
        scored = scoring.add_emotion_shares(scoring.add_emotion_counts(scored))
    scored = scoring.sentiment_sums(scored, "_sums")
    filtered = F.expr(scoring.filtered_tokens_sql("`text`", default_stop_words()))
    scores = F.struct(
        F.col("sentiment_score"), F.col("sentiment_magnitude"),
        sentiment_label(F.col("sentiment_score")).alias("sentiment_label"),
        filtered.alias("filtered_tokens"),
        *([F.col("most_relevant_emotion"), F.col(scoring.EMOTION_SHARES)] if emotions else []),
        *([F.col("entities")] if entities else []),
        F.when(~is_scoreable(F.col("text")), F.lit("Empty text")).alias("error"),
        *[F.col(f"_sums.{k}").alias(f"sentiment_{k}") for k in ("total", "absolute", "hits")])
    # The generator lets filters on the comment's own columns through, so they run before
    # the scorer, and keeps filters on scores above it, so they don't score a second time.
    whole = scored.select(*first.columns, F.explode(F.array(scores)).alias("_scores")).select(*first.columns, "_scores.*")
    columns = [[f"`{c}`"] if c != scoring.EMOTION_SHARES else scoring.emotion_score_sql(c) for c in whole.columns]
    return whole.selectExpr(*[c for part in columns for c in part])


def comment_view(enriched: DataFrame) -> DataFrame:
    """The 42 comment-table columns, in order; no entities."""
    return enriched.select(*COMMENT_TABLE_COLUMNS)


def entity_explode(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per entity with its 1-based position; NULL or empty arrays give no rows."""
    # The outer form plus an explicit filter keeps the optimizer from inferring a
    # size(entities) > 0 filter that would re-evaluate the scorer below the explode.
    exploded = scored.select("id", *keep, F.posexplode_outer("entities").alias("pos", "entity"))
    return exploded.where(F.col("pos").isNotNull()).select(
        "id", *keep, (F.col("pos") + 1).cast("int").alias("entity_index"),
        F.col("entity.name").alias("name"), F.col("entity.type").alias("type"),
        F.col("entity.salience").alias("salience"), F.col("entity.sentiment_label").alias("sentiment_label"),
        F.col("entity.sentiment_score").alias("sentiment_score"),
        F.col("entity.sentiment_magnitude").alias("sentiment_magnitude"))


def entity_view(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 46 entity-table columns (plus ``keep``): comment columns repeated once per entity."""
    exploded = (enriched.select("*", F.explode_outer("entities").alias("_entity"))
                .where(F.col("_entity").isNotNull()))
    renamed = {
        "entity_name": "_entity.name", "entity_type": "_entity.type",
        "entity_salience": "_entity.salience", "entity_sentiment_label": "_entity.sentiment_label",
        "entity_sentiment_score": "_entity.sentiment_score",
        "entity_sentiment_magnitude": "_entity.sentiment_magnitude",
    }
    return exploded.select(*[F.col(renamed[c]).alias(c) if c in renamed else F.col(c)
                             for c in ENTITY_TABLE_COLUMNS], *keep)
