"""Recurring phrases against a plain reading of one comment after the other."""

import math
import re
from collections import Counter, defaultdict

import pytest

from voxpop.functions.text import default_stop_words
from voxpop.operators.phrases import pair_counts, recurring_phrases
from voxpop.plans.tables import scored_comments


def plain_reading(comments, least=5):
    tokens = {i: re.findall("[a-z0-9_]+", (t or "").lower()) for i, t, _ in comments}
    pairs = [(i, *p) for i, t in tokens.items() for p in zip(t, t[1:])]
    both, first, second = Counter((a, b) for _, a, b in pairs), Counter(a for _, a, _ in pairs), Counter(b for *_, b in pairs)
    holders, total, stop = defaultdict(set), len(pairs), set(default_stop_words())
    for i, a, b in pairs:
        holders[a, b].add(i)

    def linked(a, b):
        o = both[a, b]
        if {a, b} & stop or len(holders[a, b]) < least or o * total <= first[a] * second[b]:
            return False
        rows, columns = (first[a], total - first[a]), (second[b], total - second[b])
        cells = ((o, first[a] - o), (second[b] - o, total - first[a] - second[b] + o))
        return 2 * sum(x * math.log(x * total / (rows[r] * columns[c])) for r in (0, 1) for c in (0, 1) if (x := cells[r][c])) >= 10.83

    links = {pair for pair in both if linked(*pair)}
    held = defaultdict(set)
    for i, t in tokens.items():
        for at in range(len(t)):
            for n in range(2, 6):
                if at + n <= len(t) and all(p in links for p in zip(t[at:at + n], t[at + 1:at + n])):
                    held[tuple(t[at:at + n])].add(i)
    uses = defaultdict(list)
    for i, t in tokens.items():
        at = 0
        while at < len(t):
            n = next((n for n in range(5, 1, -1) if at + n <= len(t) and len(held.get(tuple(t[at:at + n]), ())) >= least), 1)
            if n > 1:
                uses[" ".join(t[at:at + n])].append(i)
            at += n
    score = {i: s for i, _, s in comments}
    known = {p: [score[i] for i in set(ids) if score[i] is not None] for p, ids in uses.items()}
    return {(p, len(ids), len(set(ids)), round(sum(known[p]) / len(known[p]), 9) if known[p] else None) for p, ids in uses.items()}


def answers(df):
    return {(r.phrase, r.occurrences, r.comments, None if r.mean_score is None else round(r.mean_score, 9)) for r in df.collect()}


def test_overlapping_names(spark):
    # Made-up comments: overlapping names, a phrase within a longer one, repeats, and texts without any.
    texts = ["New York City hall", "new york city", "york city hall opened", "big apple pie big apple pie", "the new york times", None, "", "hall"]
    comments = [(f"c{n}-{i}", t if i % 4 else f"{t} {t}", i / 10 if i % 3 else None) for n, t in enumerate(texts) for i in range(7)]
    got = answers(recurring_phrases(spark.createDataFrame(comments, "id string, text string, sentiment_score double")))
    assert len(got) > 3 and got == plain_reading(comments)


@pytest.mark.parametrize("folder", ["medium"])
def test_stored_comments(spark, request, folder, scratch):
    scored_comments(spark, request.getfixturevalue(folder)).select("id", "text", "sentiment_score").write.parquet(f"{scratch}/comments")
    comments = spark.read.parquet(f"{scratch}/comments")
    assert answers(recurring_phrases(comments)) == plain_reading([tuple(r) for r in comments.collect()])


def test_pairs_are_summed_before_they_are_sent(spark):
    # Made-up comments: one sum a pair leaves each task, without the ids of the comments that hold it.
    documents = spark.createDataFrame([(f"c{i}", ["red", "fox", "red", "fox"]) for i in range(4)], "id string, tokens array<string>")
    counts = pair_counts(documents)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("HashAggregate(keys=[pair") == 2
    assert {tuple(r) for r in counts.collect()} == {("red", "fox", 8.0, 4), ("fox", "red", 4.0, 4)}
