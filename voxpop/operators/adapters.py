"""Outside scorers behind a batch boundary: language services and downloaded models.

``score_with_adapter`` runs a scorer over a text column with ``mapInPandas``:
each task builds one client from a factory (so a set-up failure, such as a
missing credential, fails the job), sends each scoreable text once, and turns
a failing text into NULL scores plus an ``error`` message while the task goes
on.  Unscoreable text is never sent and gets the error 'Empty text'.  Only
the id and text columns cross into Python; results are joined back by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxpop.functions.labels import sentiment_label
from voxpop.functions.text import TOKEN_PATTERN, default_stop_words, is_scoreable
from voxpop.operators import scoring
from voxpop.schemas import ENTITIES, EMOTIONS

EMPTY_TEXT = "Empty text"

# A scorer factory returns a callable mapping one text to a dict of output fields.
ScorerFactory = Callable[[], Callable[[str], dict]]

def _scoreable(text) -> bool:
    # str.strip() removes exactly the white space that makes a text unscoreable.
    return isinstance(text, str) and text.strip() != ""


def score_with_adapter(df: DataFrame, factory: ScorerFactory, fields: T.StructType,
                       text: str = "text", key: str = "id") -> DataFrame:
    """Rows of (key, *fields, error): one scorer call per scoreable text, failures kept as errors."""
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), *fields.fields,
                           T.StructField("error", T.StringType())])
    names = [f.name for f in fields.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = factory()
        for batch in batches:
            out = {key: batch[key].tolist(), **{n: [] for n in names}, "error": []}
            for value in batch[text].tolist():
                if not _scoreable(value):
                    result, error = {}, EMPTY_TEXT
                else:
                    try:
                        result, error = scorer(value), None
                    except Exception as exc:  # one bad text costs one row
                        result, error = {}, f"{type(exc).__name__}: {exc}"
                for n in names:
                    out[n].append(result.get(n))
                out["error"].append(error)
            yield pd.DataFrame(out, columns=[key, *names, "error"])

    return df.select(key, text).mapInPandas(run, schema)


SENTIMENT_FIELDS = T.StructType([T.StructField("sentiment_score", T.DoubleType()),
                                 T.StructField("sentiment_magnitude", T.DoubleType())])


def model_scoring(df: DataFrame, factory: ScorerFactory, text: str = "text") -> DataFrame:
    """Document sentiment from an outside scorer, labelled in Spark; errors kept per row."""
    scored = score_with_adapter(df, factory, SENTIMENT_FIELDS, text)
    return scored.select("id", "sentiment_score", "sentiment_magnitude",
                         sentiment_label(F.col("sentiment_score")).alias("sentiment_label"), "error")


# Output of a language service: document sentiment and an entity array.
ANALYSIS = T.StructType([
    T.StructField("document_sentiment_score", T.DoubleType()),
    T.StructField("document_sentiment_magnitude", T.DoubleType()),
    T.StructField("document_sentiment_label", T.StringType()),
    T.StructField("entities", ENTITIES),
    T.StructField("error", T.StringType()),
])


def decode_analysis(df: DataFrame, analysis: str) -> DataFrame:
    """Lift an analysis JSON column to sentiment columns and entities; an error object gives NULLs."""
    parsed = F.from_json(F.col(analysis), ANALYSIS)
    failed = parsed["error"].isNotNull()
    return df.select(
        "*",
        F.when(~failed, parsed["document_sentiment_score"]).alias("sentiment_score"),
        F.when(~failed, parsed["document_sentiment_magnitude"]).alias("sentiment_magnitude"),
        F.when(~failed, parsed["document_sentiment_label"]).alias("sentiment_label"),
        F.when(~failed, parsed["entities"]).alias("entities"),
        parsed["error"].alias("error"),
    ).drop(analysis)


# What the two outside models say about a text, or why they failed.
ANSWERS = T.StructType([
    *SENTIMENT_FIELDS.fields, T.StructField("entities", ENTITIES), T.StructField("language_error", T.StringType()),
    T.StructField("emotions", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())]))),
    T.StructField("emotion_error", T.StringType()),
])


def ask_models(df: DataFrame, language: ScorerFactory, emotions: ScorerFactory, text: str = "text") -> DataFrame:
    """Add ``answers``: what both models say about each text, in one pass with one call to each.

    The rows' own columns pass through untouched.  A set-up failure of either
    model fails the job; a failing text leaves its message.
    """
    schema = T.StructType([*df.schema.fields, T.StructField("answers", ANSWERS)])

    def ask(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        models = (("language_error", language()), ("emotion_error", emotions()))
        kind = to_arrow_type(ANSWERS)
        for batch in batches:
            answers = []
            for value in batch.column(names.index(text)).to_pylist():
                answer: dict = {}
                if _scoreable(value):
                    for failure, model in models:
                        try:
                            answer.update(model(value))
                        except Exception as exc:  # one bad text costs one row
                            answer[failure] = f"{type(exc).__name__}: {exc}"
                answers.append({name: answer.get(name) for name in ANSWERS.names})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(answers, kind)], [*names, "answers"])

    names = df.columns
    return df.mapInArrow(ask, schema)


def outside_enrichment(df: DataFrame, language: ScorerFactory, emotions: ScorerFactory, sent: str = "text") -> DataFrame:
    """Comments with the comment table's score columns and ``entities``, from outside models.

    ``language`` returns sentiment_score, sentiment_magnitude and entities for a
    text; ``emotions`` returns ``{"emotions": [{"label", "score"}, ...]}``.  Tokens
    come from the text itself.  Equal best emotions go to the one listed first.
    ``sent`` names the column that the models get, where that is not the text as it
    stands, but a translation of it, say.
    """
    answers = F.col("answers")
    names = ", ".join(f"'{e}'" for e in EMOTIONS)
    best = (f"array_max(transform(array({names}), (e, i) -> CASE WHEN try_element_at(_by_label, e) IS NOT NULL "
            "THEN named_struct('score', try_element_at(_by_label, e), 'order', -i, 'emotion', e) END)).emotion")
    tokens = scoring.without_stop_words_sql(f"regexp_extract_all(lower(`text`), '{TOKEN_PATTERN}', 0)", default_stop_words())
    entities = F.transform(answers["entities"], lambda e: e.withField("sentiment_label", sentiment_label(e["sentiment_score"])))
    asked = ask_models(df, language, emotions, sent).selectExpr("*", "map_from_entries(answers.emotions) AS _by_label")
    return asked.select(
        *df.columns, answers["sentiment_score"].alias("sentiment_score"), answers["sentiment_magnitude"].alias("sentiment_magnitude"),
        sentiment_label(answers["sentiment_score"]).alias("sentiment_label"),
        F.expr(f"{tokens} AS filtered_tokens"), F.expr(f"{best} AS most_relevant_emotion"),
        *[F.expr(f"try_element_at(_by_label, '{e}') AS `{e}`") for e in EMOTIONS], entities.alias("entities"),
        F.when(~is_scoreable(F.col("text")), F.lit(EMPTY_TEXT)).otherwise(
            F.coalesce(answers["language_error"], answers["emotion_error"])).alias("error"))


def outside_scoring(df: DataFrame, language: ScorerFactory, emotions: ScorerFactory) -> DataFrame:
    """Only the scores of ``outside_enrichment``, by comment id."""
    return outside_enrichment(df, language, emotions).select(
        "id", "sentiment_score", "sentiment_magnitude", "sentiment_label", "entities", "most_relevant_emotion", *EMOTIONS, "error")


def language_service_factory() -> Callable[[str], dict]:
    """A client for a cloud natural-language service: document and entity sentiment from one call."""
    from google.cloud import language_v1  # imported on the executor; absent offline

    client = language_v1.LanguageServiceClient()
    wanted = {"extract_document_sentiment": True, "extract_entity_sentiment": True}

    def analyse(value: str) -> dict:
        document = language_v1.Document(content=value, type_=language_v1.Document.Type.PLAIN_TEXT)
        answer = client.annotate_text(request={"document": document, "features": wanted})
        return {
            "sentiment_score": float(answer.document_sentiment.score),
            "sentiment_magnitude": float(answer.document_sentiment.magnitude),
            "entities": [{"name": e.name, "type": language_v1.Entity.Type(e.type_).name,
                          "salience": float(e.salience), "sentiment_label": None,
                          "sentiment_score": float(e.sentiment.score),
                          "sentiment_magnitude": float(e.sentiment.magnitude)} for e in answer.entities],
        }
    return analyse


def emotion_model_factory(model: str = "bhadresh-savani/bert-base-go-emotion") -> Callable[[str], dict]:
    """A downloaded 28-emotion text classifier, truncating each text to 512 tokens."""
    from transformers import pipeline  # imported on the executor; absent offline

    classify = pipeline("text-classification", model=model, top_k=None)

    def predict(value: str) -> dict:
        scores = classify(value, truncation=True, max_length=512)[0]
        return {"emotions": [{"label": s["label"], "score": float(s["score"])} for s in scores]}
    return predict
