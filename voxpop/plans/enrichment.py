"""Batch enrichment: the comment and entity tables from the whole stored topic.

The same functions feed the streaming job (``voxpop.streaming.enrichment``),
so batch and stream give the same rows.  Plan: one shuffle (first delivery
per id, partially aggregated), then scoring as narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.functions.lexicon import Lexicons, load_lexicons
from voxpop.operators import scoring, topic, views
from voxpop.schemas import COMMENT_BASE_COLUMNS, COMMENT_TABLE_COLUMNS
from voxpop.sources.tables import read_table, table_path


_LEXICONS: dict[tuple, Lexicons] = {}


def _lexicon_files_key(spark: SparkSession, root: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = []
    for name in ("sentiment_terms", "entity_terms", "emotion_terms"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            key.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(key))


def lexicons(spark: SparkSession, root: str, sentiment: bool = True, entities: bool = True,
             emotions: bool = True) -> Lexicons:
    """The lexicons under ``root``, read once per session and unchanged files."""
    key = (id(spark), root, sentiment, entities, emotions, _lexicon_files_key(spark, root))
    if key not in _LEXICONS:
        _LEXICONS[key] = load_lexicons(
            read_table(spark, root, "sentiment_terms") if sentiment else None,
            read_table(spark, root, "entity_terms") if entities else None,
            read_table(spark, root, "emotion_terms") if emotions else None,
        )
    return _LEXICONS[key]


def enriched_first_deliveries(first: DataFrame, lex: Lexicons, entities: bool = True) -> DataFrame:
    """Score first deliveries once; keeps the ``entities`` array for the entity table."""
    return views.enrich(first, lex, entities=entities)


def comment_table(enriched: DataFrame) -> DataFrame:
    return views.conform_to_mapping(enriched.select(*COMMENT_TABLE_COLUMNS))


def entity_table(enriched: DataFrame) -> DataFrame:
    return views.conform_to_mapping(views.entity_view(enriched))


def _first(spark: SparkSession, root: str) -> DataFrame:
    return topic.dedup_by_id(read_table(spark, root, "comment_records"))


def enrichment_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The comment table rebuilt from the whole stored topic."""
    lex = lexicons(spark, root)
    return comment_table(enriched_first_deliveries(_first(spark, root), lex, entities=False))


def entity_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The entity table rebuilt from the whole stored topic."""
    return entity_table(enriched_first_deliveries(_first(spark, root), lexicons(spark, root)))


def comment_view(spark: SparkSession, root: str) -> DataFrame:
    """Per-comment table with published_at as parsed (not yet typed)."""
    lex = lexicons(spark, root, entities=False)
    return views.comment_view(enriched_first_deliveries(_first(spark, root), lex, entities=False))


def entity_view(spark: SparkSession, root: str) -> DataFrame:
    return views.entity_view(enriched_first_deliveries(_first(spark, root), lexicons(spark, root)))


def conform_to_mapping(spark: SparkSession, root: str) -> DataFrame:
    first = _first(spark, root).select(*COMMENT_BASE_COLUMNS, "video_id")
    return views.conform_to_mapping(first)


def blank_text_guard(spark: SparkSession, root: str) -> DataFrame:
    from voxpop.functions.text import is_scoreable
    return _first(spark, root).select("id", "text", is_scoreable(F.col("text")).alias("scoreable"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    from voxpop.functions.text import tokenize as tokens
    return _first(spark, root).select("id", tokens(F.col("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    from voxpop.functions.text import remove_stop_words as drop_stop, tokenize as tokens
    return _first(spark, root).select("id", drop_stop(tokens(F.col("text"))).alias("filtered_tokens"))


def doc_sentiment(spark: SparkSession, root: str) -> DataFrame:
    lex = lexicons(spark, root, entities=False, emotions=False)
    return scoring.doc_sentiment(_first(spark, root), lex).select("id", "sentiment_score", "sentiment_magnitude")


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    from voxpop.functions.labels import sentiment_label as label
    return doc_sentiment(spark, root).select("id", "sentiment_score",
                                              label(F.col("sentiment_score")).alias("sentiment_label"))


def entity_sentiment(spark: SparkSession, root: str) -> DataFrame:
    lex = lexicons(spark, root, emotions=False)
    return scoring.entity_sentiment(_first(spark, root), lex).select("id", "entities")


def entity_explode(spark: SparkSession, root: str) -> DataFrame:
    return views.entity_explode(entity_sentiment(spark, root))


def emotion_scores(spark: SparkSession, root: str) -> DataFrame:
    from voxpop.schemas import EMOTIONS
    lex = lexicons(spark, root, sentiment=False, entities=False)
    return scoring.emotion_scores(_first(spark, root), lex).select("id", *EMOTIONS)


def top_emotion(spark: SparkSession, root: str) -> DataFrame:
    lex = lexicons(spark, root, sentiment=False, entities=False)
    return scoring.emotion_scores(_first(spark, root), lex).select("id", "most_relevant_emotion")
