"""Lexicon scorers: document sentiment, entity sentiment and 28 emotions.

All three run as projections with higher-order array functions over each
comment's tokens, written as SQL text so that each expression reaches the
JVM in one call.  With inlined lexicons (see ``voxpop.functions.lexicon``)
scoring adds no shuffle and keeps rows where they are, so the streaming job
scores a micro-batch in place; with lexicon tables the token annotation is a
join and one regrouping shuffle by comment id.

Each comment is split into sentences and every token is annotated once with
its sentiment weight, entity (name, type) and emotion id.  Per sentence we keep a small
summary (first-token weight, whether the last token negates, sums over the
other tokens, entities named), and sentiment over any run of sentences is a
fold of those summaries.  That gives document and entity sentiment with one
lookup per token and no quadratic re-scans.

Rules:
  * sentiment: a hit is a token in the sentiment lexicon; a hit right after
    no/not/nor/never/t counts negated.  score = sum(w) / (100 * hits),
    magnitude = sum(|w|) / 100, and 0, 0 without hits.
  * entities: a mention is a token in the gazetteer.  Salience is the
    entity's share of the comment's mentions; its sentiment is the rule above
    over the tokens, in text order, of the sentences that mention it.  Sorted
    by salience descending, then name, then type.
  * emotions: over the first 512 tokens, each emotion's share of the emotion
    hits; no hits scores neutral 1.
Unscoreable text (NULL, empty, white space) gets NULL scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.functions.lexicon import Lexicons, sql_string
from voxpop.functions.text import NEGATORS, SENTENCE_PATTERN, TOKEN_PATTERN, is_scoreable, tokenize
from voxpop.schemas import EMOTIONS

EMOTION_TOKEN_CAP = 512
# The sentence-boundary pattern as a SQL string literal body.
SENTENCE_SQL = "[.!?\\\\n]+"

SENTS = "_sentences"
SUMMARIES = "_sentence_summaries"
MENTIONS = "_mentions"
EMOTION_COUNTS = "_emotion_counts"
EMOTION_SHARES = "_emotion_shares"
_INTERNAL = (SENTS, SUMMARIES, MENTIONS, EMOTION_COUNTS, EMOTION_SHARES)


def annotated_sentences_sql(text: str, lex: Lexicons) -> str:
    """SQL: array<array<struct<token, found<weight, entity, emotion>>>>, tokens per sentence, looked up once."""
    return (
        f"transform(split({text}, '{SENTENCE_SQL}'), s -> "
        f"transform(regexp_extract_all(lower(s), '{TOKEN_PATTERN}', 0), t -> named_struct("
        f"'token', t, 'found', {lex.lookup_sql('t')})))"
    )


_NEG_SQL = "(" + ", ".join(f"'{w}'" for w in NEGATORS) + ")"


def entities_sql(tokens: str) -> str:
    return f"transform(filter({tokens}, a -> a.found.entity IS NOT NULL), a -> a.found.entity)"


def sentence_summaries_sql(sentences: str) -> str:
    """SQL: per sentence, n, first_weight, last_negates, rest(total, absolute, hits) and entities.

    ``rest`` covers every token but the first, whose negation depends only on
    tokens of the same sentence; the first token's depends on the sentence
    before it in whatever run of sentences is being scored.
    """
    rest = (
        "aggregate(zip_with(slice(st, 2, greatest(size(st) - 1, 0)), slice(st, 1, greatest(size(st) - 1, 0)), "
        f"(cur, prev) -> CASE WHEN prev.token IN {_NEG_SQL} THEN -cur.found.weight ELSE cur.found.weight END), "
        "named_struct('total', 0L, 'absolute', 0L, 'hits', 0L), "
        "(acc, w) -> CASE WHEN w IS NULL THEN acc ELSE named_struct('total', acc.total + w, "
        "'absolute', acc.absolute + abs(w), 'hits', acc.hits + 1) END)"
    )
    return (
        f"transform({sentences}, st -> named_struct("
        "'n', size(st), 'first_weight', get(st, 0).found.weight, "
        f"'last_negates', coalesce(get(st, size(st) - 1).token IN {_NEG_SQL}, false), "
        f"'rest', {rest}, "
        f"'entities', array_distinct({entities_sql('st')})))"
    )


def _fold_sql(summaries: str, finish: str) -> str:
    """SQL: fold sentence summaries, taken in order as one token run, into (total, absolute, hits)."""
    return (
        f"aggregate({summaries}, named_struct('total', 0L, 'absolute', 0L, 'hits', 0L, 'negate_next', false), "
        "(acc, s) -> CASE WHEN s.n = 0 THEN acc ELSE named_struct("
        "'total', acc.total + s.rest.total + "
        "coalesce(CASE WHEN acc.negate_next THEN -s.first_weight ELSE s.first_weight END, 0), "
        "'absolute', acc.absolute + s.rest.absolute + coalesce(abs(s.first_weight), 0), "
        "'hits', acc.hits + s.rest.hits + CASE WHEN s.first_weight IS NULL THEN 0 ELSE 1 END, "
        "'negate_next', s.last_negates) END, "
        f"acc -> {finish})"
    )


_SCORE_FINISH = ("named_struct('score', CASE WHEN acc.hits > 0 THEN acc.total / (100 * acc.hits) ELSE 0.0D END, "
                 "'magnitude', acc.absolute / 100.0D)")
_SUMS_FINISH = "named_struct('total', acc.total, 'absolute', acc.absolute, 'hits', acc.hits)"


def sentiment_sql(summaries: str) -> str:
    """SQL: struct(score, magnitude) of the sentences in ``summaries``."""
    return _fold_sql(summaries, _SCORE_FINISH)


def sentiment_sums_sql(summaries: str) -> str:
    """SQL: struct(total, absolute, hits): signed and absolute weight sums and the hit count."""
    return _fold_sql(summaries, _SUMS_FINISH)


def label_sql(score: str) -> str:
    """SQL form of ``voxpop.functions.labels.sentiment_label``."""
    return (f"CASE WHEN {score} IS NULL OR isnan({score}) THEN CAST(NULL AS STRING) "
            f"WHEN {score} > 0.6D THEN 'very positive' WHEN {score} > 0.2D THEN 'positive' "
            f"WHEN {score} >= -0.2D THEN 'neutral' WHEN {score} >= -0.6D THEN 'negative' "
            "ELSE 'very negative' END")


def mentions_sql(sentences: str) -> str:
    return f"flatten(transform({sentences}, st -> {entities_sql('st')}))"


def ranked_entities_sql(summaries: str, mentions: str) -> str:
    """SQL: entities by salience descending, then name, then type, with their sentiment."""
    salience = f"size(filter({mentions}, x -> x = ent)) / size({mentions})"
    fold = sentiment_sql(f"filter({summaries}, s -> array_contains(s.entities, ent))")
    return (f"sort_array(transform(array_distinct({mentions}), ent -> named_struct("
            f"'order_salience', -({salience}), 'entity', ent, 'salience', {salience}, 'sentiment', {fold})))")


def named_entities_sql(ranked: str) -> str:
    return (f"transform({ranked}, e -> named_struct('name', e.entity.name, "
            f"'type', e.entity.type, 'salience', e.salience, "
            f"'sentiment_label', {label_sql('e.sentiment.score')}, 'sentiment_score', e.sentiment.score, "
            "'sentiment_magnitude', e.sentiment.magnitude))")


def emotion_ids_sql(sentences: str) -> str:
    return (f"transform(filter(slice(flatten({sentences}), 1, {EMOTION_TOKEN_CAP}), a -> a.found.emotion IS NOT NULL), "
            "a -> a.found.emotion)")


def emotion_counts_sql(ids: str) -> str:
    """SQL: array<int> of 29 from emotion ids of the first 512 tokens: hits per emotion, then all hits."""
    per_emotion = ", ".join(f"size({ids}) - size(array_remove({ids}, {k}))" for k in range(len(EMOTIONS)))
    return f"CASE WHEN {ids} IS NOT NULL THEN array({per_emotion}, size({ids})) END"


def emotion_shares_sql(counts: str) -> str:
    """SQL: array<double> of the 28 emotion scores, from emotion hit counts."""
    n = len(EMOTIONS)
    neutral = ", ".join("1.0D" if k == 0 else "0.0D" for k in range(n))
    return (f"CASE WHEN {counts} IS NULL THEN NULL WHEN {counts}[{n}] > 0 "
            f"THEN transform(slice({counts}, 1, {n}), c -> c / {counts}[{n}]) ELSE array({neutral}) END")


def emotion_score_sql(shares: str) -> list[str]:
    """SQL for the 28 emotion scores as columns named after the emotions.

    They only read an array: formulas for 28 columns would make a method that
    is too long for the JVM to compile, and slow.
    """
    return [f"get({shares}, {k}) AS `{name}`" for k, name in enumerate(EMOTIONS)]


def top_emotion_sql(counts: str) -> str:
    """SQL: the best-scoring emotion; equal scores go to the emotion listed first."""
    names = ", ".join(f"'{name}'" for name in EMOTIONS)
    hits = f"slice({counts}, 1, {len(EMOTIONS)})"
    return f"CASE WHEN {counts} IS NOT NULL THEN element_at(array({names}), CAST(array_position({hits}, array_max({hits})) AS INT)) END"


# DataFrame-level operators -------------------------------------------------

def _joined_sentences(df: DataFrame, lex: Lexicons, text: str, key: str) -> DataFrame:
    """Annotate tokens by joining the lexicon tables, for lexicons too large to inline.

    Tokens are exploded with their sentence and position, left-joined to each
    lexicon on the token (adaptive execution broadcasts a small lexicon and
    splits skewed token partitions otherwise), and regrouped per ``key``,
    which must be unique and non-NULL.  Sentences without tokens are dropped;
    they do not affect any score.
    """
    weights, entities, emotions = lex.tables
    ok = is_scoreable(F.col(text))
    sentences = df.where(ok).select(key, F.posexplode(F.split(F.col(text), SENTENCE_PATTERN)).alias("_s", "_sentence"))
    tokens = sentences.select(key, "_s", F.posexplode(tokenize(F.col("_sentence"))).alias("_t", "token"))
    annotated = (tokens.join(weights, "token", "left").join(entities, "token", "left")
                 .join(emotions, "token", "left"))
    grouped = annotated.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_s", "_t", "token", "weight", "entity", "emotion"))).alias("_toks"))
    nested = grouped.selectExpr(
        f"`{key}` AS _k",
        "transform(array_distinct(transform(_toks, a -> a._s)), si -> transform(filter(_toks, a -> a._s = si), "
        "a -> named_struct('token', a.token, 'found', named_struct('weight', a.weight, 'entity', a.entity, 'emotion', a.emotion)))) "
        "AS _nested")
    joined = df.join(nested, F.col(key) == F.col("_k"), "left")
    empty = F.array().cast(nested.schema["_nested"].dataType)
    return joined.withColumn(SENTS, F.when(ok, F.coalesce(F.col("_nested"), empty))).drop("_k", "_nested")


def annotate(df: DataFrame, lex: Lexicons, text: str = "text", key: str = "id") -> DataFrame:
    """Add the internal per-sentence annotations every scorer reads (NULL when unscoreable)."""
    if lex.inline:
        ok = is_scoreable(F.col(text))
        with_sentences = df.withColumn(SENTS, F.when(ok, F.expr(annotated_sentences_sql(f"`{text}`", lex))))
    else:
        with_sentences = _joined_sentences(df, lex, text, key)
    return with_sentences.selectExpr("*", f"{sentence_summaries_sql(SENTS)} AS {SUMMARIES}",
                                     f"{mentions_sql(SENTS)} AS {MENTIONS}")


def drop_annotations(df: DataFrame) -> DataFrame:
    return df.drop(*_INTERNAL)


def add_sentiment(df: DataFrame) -> DataFrame:
    return (df.selectExpr("*", f"{sentiment_sql(SUMMARIES)} AS _doc_sentiment")
              .selectExpr("*", "_doc_sentiment.score AS sentiment_score",
                          "_doc_sentiment.magnitude AS sentiment_magnitude")
              .drop("_doc_sentiment"))


def sentiment_sums(df: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = struct(total, absolute, hits) of the document's sentiment hits."""
    return df.selectExpr("*", f"{sentiment_sums_sql(SUMMARIES)} AS {out}")


def add_entities(df: DataFrame, lex: Lexicons) -> DataFrame:
    return (df.selectExpr("*", f"{ranked_entities_sql(SUMMARIES, MENTIONS)} AS _ranked_entities")
              .selectExpr("*", f"{named_entities_sql('_ranked_entities')} AS entities")
              .drop("_ranked_entities"))


def add_emotion_counts(df: DataFrame) -> DataFrame:
    with_ids = df.selectExpr("*", f"{emotion_ids_sql(SENTS)} AS _emotion_ids")
    return with_ids.selectExpr("*", f"{emotion_counts_sql('_emotion_ids')} AS {EMOTION_COUNTS}").drop("_emotion_ids")


def add_emotion_shares(df: DataFrame) -> DataFrame:
    """Add the 28 emotion scores as one array, and most_relevant_emotion."""
    return df.selectExpr("*", f"{emotion_shares_sql(EMOTION_COUNTS)} AS {EMOTION_SHARES}",
                         f"{top_emotion_sql(EMOTION_COUNTS)} AS most_relevant_emotion")


def add_emotions(df: DataFrame) -> DataFrame:
    shared = add_emotion_shares(df)
    return shared.selectExpr(*[f"`{c}`" for c in shared.columns[:-1]], *emotion_score_sql(EMOTION_SHARES), "most_relevant_emotion")


def without_stop_words_sql(tokens: str, stop_words) -> str:
    """SQL form of ``voxpop.functions.text.remove_stop_words``."""
    return f"filter({tokens}, t -> NOT t IN ({', '.join(sql_string(w) for w in stop_words)}))"


def filtered_tokens_sql(text: str, stop_words) -> str:
    """SQL: the comment's tokens without stop words (NULL text gives NULL)."""
    tokens = (f"coalesce(transform(flatten({SENTS}), a -> a.token), "
              f"regexp_extract_all(lower({text}), '{TOKEN_PATTERN}', 0))")
    return f"CASE WHEN {text} IS NULL THEN NULL ELSE {without_stop_words_sql(tokens, stop_words)} END"


def doc_sentiment(df: DataFrame, lex: Lexicons, text: str = "text") -> DataFrame:
    """Add sentiment_score and sentiment_magnitude (NULL for unscoreable text)."""
    return drop_annotations(add_sentiment(annotate(df, lex, text)))


def entity_sentiment(df: DataFrame, lex: Lexicons, text: str = "text") -> DataFrame:
    """Add the ``entities`` array (NULL for unscoreable text, [] without mentions)."""
    return drop_annotations(add_entities(annotate(df, lex, text), lex))


def emotion_scores(df: DataFrame, lex: Lexicons, text: str = "text") -> DataFrame:
    """Add the 28 emotion columns and most_relevant_emotion (NULL for unscoreable text)."""
    return drop_annotations(add_emotions(add_emotion_counts(annotate(df, lex, text))))


def emotion_columns(df: DataFrame, pairs: str) -> DataFrame:
    """Spread a model's array<struct<label, score>> into the 28 emotion columns.

    A label absent from the pairs gives NULL; labels match exactly.
    """
    by_label = F.map_from_entries(F.col(pairs))
    return df.select("*", *[F.try_element_at(by_label, F.lit(name)).cast("double").alias(name)
                            for name in EMOTIONS])
