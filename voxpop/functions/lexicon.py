"""Lexicons for the scorers: plan constants when small, joined tables otherwise.

The three lexicons (sentiment weights, entity gazetteer, emotion terms) are
dimension tables.  Each is read once and checked against ``MAX_INLINE_TERMS``
(only that many rows plus one ever reach the driver).  When all three fit,
they become one literal hash table: a token lookup reads one of its small maps
and gives what all three know about the token, so scoring never joins or
shuffles.  When one does not fit, the lexicons stay tables and the scorer
annotates tokens with joins instead (see ``voxpop.operators.scoring``).
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.schemas import EMOTIONS

MAX_INLINE_TERMS = 200_000


class LexiconTooLarge(ValueError):
    """A lexicon holds more terms than can be inlined into a plan."""


def _bounded_rows(df: DataFrame, key: str, fields: list[str], limit: int, name: str):
    distinct = df.select(key, *fields).where(F.col(key).isNotNull()).dropDuplicates([key])
    rows = distinct.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LexiconTooLarge(
            f"{name} has more than {limit} distinct terms; raise MAX_INLINE_TERMS or shrink it"
        )
    return sorted(rows, key=lambda r: r[key])


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


ENTITY_SQL_TYPE = "STRUCT<name: STRING, type: STRING>"
#: What the lexicons know about a term; NULL in the fields of a lexicon that lacks it.
FOUND_SQL_TYPE = f"STRUCT<weight: INT, entity: {ENTITY_SQL_TYPE}, emotion: INT>"


def lookup_table(terms: dict[str, dict]) -> str:
    """SQL of an array of small maps, term -> ``FOUND_SQL_TYPE``; a term is in the map its CRC-32 points to.

    Spark searches a map from its first key on, so one map of all terms would cost
    every hit half the lexicon.  The table is one JSON text, which Spark reads once a
    plan: a long list of literals would be analysed anew in every micro-batch.
    """
    maps: list[dict] = [{} for _ in range(2 * len(terms) + 1)]
    for term, found in terms.items():
        maps[zlib.crc32(term.encode()) % len(maps)][term] = found
    text = json.dumps([m or None for m in maps], ensure_ascii=False, separators=(",", ":"))
    return f"from_json({sql_string(text)}, 'ARRAY<MAP<STRING, {FOUND_SQL_TYPE}>>')"


@dataclass(frozen=True)
class Lexicons:
    """Sentiment weights, entities and emotion ids, keyed by lower-case term.

    An entity is the struct (name, type); an emotion is its index in
    ``EMOTIONS``.  ``inline`` lexicons are a plan constant (``table``, with
    ``maps`` maps); otherwise ``tables`` holds three DataFrames keyed by
    ``token``: (token, weight), (token, entity), (token, emotion).
    """

    inline: bool
    table: str = ""
    maps: int = 0
    tables: tuple[DataFrame, DataFrame, DataFrame] | None = None

    def lookup_sql(self, token: str) -> str:
        """SQL for what the lexicons know about the expression ``token``, or NULL when it is not a term."""
        return f"try_element_at(get({self.table}, CAST(crc32(CAST({token} AS BINARY)) % {self.maps} AS INT)), {token})"


def _inlined(sentiment_terms, entity_terms, emotion_terms, limit: int) -> Lexicons:
    terms: dict[str, dict] = defaultdict(dict)
    if sentiment_terms is not None:
        for r in _bounded_rows(sentiment_terms, "term", ["weight"], limit, "sentiment lexicon"):
            terms[r["term"]]["weight"] = int(r["weight"])
    if entity_terms is not None:
        for r in _bounded_rows(entity_terms, "term", ["name", "type"], limit, "entity gazetteer"):
            terms[r["term"]]["entity"] = {"name": r["name"], "type": r["type"]}
    if emotion_terms is not None:
        for r in _bounded_rows(emotion_terms, "term", ["emotion"], limit, "emotion lexicon"):
            if r["emotion"] in EMOTIONS:
                terms[r["term"]]["emotion"] = EMOTIONS.index(r["emotion"])
    return Lexicons(True, lookup_table(terms), 2 * len(terms) + 1)


def _tables(sentiment_terms, entity_terms, emotion_terms, spark):
    def distinct(df, cols, schema):
        if df is None:
            return spark.createDataFrame([], schema)
        return df.where(F.col("term").isNotNull()).dropDuplicates(["term"]).select(
            F.col("term").alias("token"), *cols)

    emotion_index = F.array_position(F.array(*[F.lit(e) for e in EMOTIONS]), F.col("emotion")) - 1
    return (
        distinct(sentiment_terms, [F.col("weight").cast("int").alias("weight")], "token string, weight int"),
        distinct(entity_terms, [F.struct("name", "type").alias("entity")],
                 "token string, entity struct<name: string, type: string>"),
        distinct(emotion_terms, [F.when(emotion_index >= 0, emotion_index).cast("int").alias("emotion")],
                 "token string, emotion int"),
    )


def load_lexicons(sentiment_terms: DataFrame | None, entity_terms: DataFrame | None,
                  emotion_terms: DataFrame | None, limit: int = MAX_INLINE_TERMS) -> Lexicons:
    """Read the lexicon tables that are given (a missing one matches nothing).

    All three are inlined when each has at most ``limit`` distinct terms;
    otherwise all three are kept as tables for join-based lookups.
    """
    try:
        return _inlined(sentiment_terms, entity_terms, emotion_terms, limit)
    except LexiconTooLarge:
        given = next(d for d in (sentiment_terms, entity_terms, emotion_terms) if d is not None)
        return Lexicons(False, tables=_tables(sentiment_terms, entity_terms, emotion_terms, given.sparkSession))
