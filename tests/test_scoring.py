"""Lexicon scorers checked against a brute-force Python version of the same rules."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voxpop.functions.lexicon import load_lexicons
from voxpop.operators import scoring
from voxpop.operators.views import enrich, entity_explode, entity_view
from voxpop.schemas import EMOTIONS, ENTITY_TABLE_COLUMNS

# A tiny made-up lexicon for the tests.
WEIGHTS = {"good": 60, "great": 90, "bad": -70, "awful": -100, "fine": 20}
ENTITIES = {"zorb": ("Zorb", "PERSON"), "quix": ("Quix", "LOCATION"), "zorbs": ("Zorb", "PERSON")}
EMOTION_TERMS = {"yay": "joy", "aww": "love", "hmm": "confusion", "grr": "anger"}
NEGATORS = {"no", "not", "nor", "never", "t"}
BLANK = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"


@pytest.fixture(scope="module", params=["inline", "joined"])
def lex(spark, request):
    sentiment = spark.createDataFrame(list(WEIGHTS.items()) + [("good", 60)], "term string, weight int")
    entity = spark.createDataFrame([(t, n, k) for t, (n, k) in ENTITIES.items()], "term string, name string, type string")
    emotion = spark.createDataFrame(list(EMOTION_TERMS.items()), "term string, emotion string")
    # A limit below the lexicon sizes forces the join-based lookups.
    limit = 1_000 if request.param == "inline" else 2
    lexicons = load_lexicons(sentiment, entity, emotion, limit=limit)
    assert lexicons.inline == (request.param == "inline")
    return lexicons


def tokens_of(text):
    return re.findall(r"[a-z0-9_]+", text.lower())


def sentiment_of(tokens):
    total = absolute = hits = 0
    for i, t in enumerate(tokens):
        if t in WEIGHTS:
            w = WEIGHTS[t]
            if i > 0 and tokens[i - 1] in NEGATORS:
                w = -w
            total += w
            absolute += abs(w)
            hits += 1
    return (total / (100 * hits) if hits else 0.0), absolute / 100


def label_of(s):
    if s > 0.6:
        return "very positive"
    if s > 0.2:
        return "positive"
    if s >= -0.2:
        return "neutral"
    if s >= -0.6:
        return "negative"
    return "very negative"


def expected_row(text):
    if text is None or text.strip(BLANK) == "":
        return None
    toks = tokens_of(text)
    score, magnitude = sentiment_of(toks)
    mentions = [ENTITIES[t] for t in toks if t in ENTITIES]
    sentences = [tokens_of(s) for s in re.split(r"[.!?\n]+", text)]
    ents = []
    for e in set(mentions):
        run = [t for s in sentences if any(ENTITIES.get(x) == e for x in s) for t in s]
        es, em = sentiment_of(run)
        ents.append((e[0], e[1], mentions.count(e) / len(mentions), label_of(es), es, em))
    ents.sort(key=lambda x: (-x[2], x[0], x[1]))
    emo = [EMOTION_TERMS[t] for t in toks[:512] if t in EMOTION_TERMS]
    scores = {e: (emo.count(e) / len(emo) if emo else (1.0 if e == "neutral" else 0.0)) for e in EMOTIONS}
    top = max(EMOTIONS, key=lambda e: (scores[e], -EMOTIONS.index(e)))
    return score, magnitude, ents, scores, top


def check(spark, lex, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    rows = {r.id: r for r in enrich(df, lex).collect()}
    for i, text in enumerate(texts):
        row = rows[str(i)]
        exp = expected_row(text)
        if exp is None:
            assert row.sentiment_score is None and row.entities is None and row.most_relevant_emotion is None
            assert row.error == "Empty text"
            continue
        score, magnitude, ents, scores, top = exp
        assert row.sentiment_score == pytest.approx(score) and row.sentiment_magnitude == pytest.approx(magnitude)
        got = [(e.name, e.type, e.salience, e.sentiment_label, e.sentiment_score, e.sentiment_magnitude)
               for e in row.entities]
        assert len(got) == len(ents)
        for g, x in zip(got, ents):
            assert g[:2] == x[:2] and g[2] == pytest.approx(x[2]) and g[3] == x[3]
            assert g[4] == pytest.approx(x[4]) and g[5] == pytest.approx(x[5])
        for e in EMOTIONS:
            assert row[e] == pytest.approx(scores[e])
        assert row.most_relevant_emotion == top
        assert row.error is None


def test_edge_cases(spark, lex):
    # Made-up comment texts for the test.
    check(spark, lex, [
        "Good. Not good! zorb is great, quix is awful.\nzorb never bad",
        "not. good zorb", "zorb zorbs quix", "yay aww", "aww yay", "hmm", "", "   ", None, " ",
        "GOOD Great bAd", "don't good", "won't awful", "no", "t good", "zorb. . quix good",
    ])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    ["good", "great", "bad", "awful", "fine", "not", "never", "t", "zorb", "zorbs", "quix", "yay", "aww",
     "hmm", "grr", "the", "x", ".", "!", "\n", " ", "?", "don't", "NOT"]), max_size=25).map(" ".join),
    min_size=1, max_size=6))
def test_random_texts(spark, lex, texts):
    check(spark, lex, texts)


def test_emotion_cap(spark, lex):
    text = " ".join(["x"] * 511 + ["yay", "aww", "aww"])
    check(spark, lex, [text])


def test_entity_tables(spark, lex):
    df = spark.createDataFrame([("a", "zorb quix zorb"), ("b", "nothing"), ("c", None)], "id string, text string")
    enriched = enrich(df, lex)
    exploded = entity_explode(enriched).orderBy("id", "entity_index").collect()
    assert [(r.id, r.entity_index, r.name) for r in exploded] == [("a", 1, "Zorb"), ("a", 2, "Quix")]
    view = entity_view(enriched.withColumn("type", enriched.id).withColumn("published_at", enriched.id)
                       .withColumn("author", enriched.id).withColumn("like_count", enriched.id.cast("int"))
                       .withColumn("timestamp", enriched.id.cast("timestamp"))
                       .withColumn("video_id", enriched.id))
    assert tuple(view.columns) == ENTITY_TABLE_COLUMNS and view.count() == 2


def test_emotion_columns_absent_labels(spark):
    df = spark.createDataFrame(
        [("a", [("joy", 0.5), ("love", 0.5)]), ("b", None), ("c", [("Joy", 1.0)])],
        "id string, pairs array<struct<label:string,score:double>>")
    rows = {r.id: r for r in scoring.emotion_columns(df, "pairs").collect()}
    assert rows["a"].joy == 0.5 and rows["a"].love == 0.5 and rows["a"].neutral is None
    assert all(rows["b"][e] is None for e in EMOTIONS)
    assert rows["c"].joy is None


def test_scoring_is_narrow(spark, lex):
    if not lex.inline:
        pytest.skip("join-based lookups shuffle by design")
    df = spark.createDataFrame([("a", "good zorb")], "id string, text string")
    plan = enrich(df, lex)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_terms_are_found_in_small_maps(spark):
    """Spark searches a map key by key, so a lookup must not meet the whole lexicon."""
    terms = spark.range(3000).selectExpr("concat('it\\'s \\\\ ', id) AS term", "CAST(id AS INT) AS weight")
    lexicon = load_lexicons(terms, None, None)
    assert spark.sql(f"SELECT array_max(transform({lexicon.table}, m -> size(m)))").first()[0] < 12
    assert terms.selectExpr(f"{lexicon.lookup_sql('term')}.weight = weight AS found").where("found").count() == 3000
    assert spark.sql(f"SELECT {lexicon.lookup_sql(repr('other'))}").first()[0] is None
