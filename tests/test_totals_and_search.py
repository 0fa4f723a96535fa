"""Totals at every level against expected-result SQL, and ranked search against brute force."""

import math
import re
from collections import Counter

import duckdb
import pytest

from voxpop.operators.ranking import ranked_search
from voxpop.operators.reports import sentiment_totals
from voxpop.plans.enrichment import enrichment_backfill
from voxpop.plans.reports import SENTIMENT_TOTALS_SQL


def rounded(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def test_totals_equal_sql(spark, small, scratch):
    """The stored comments include missing videos, dates, authors and labels, which are no totals."""
    enrichment_backfill(spark, small).write.parquet(f"{scratch}/comments")
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    db.execute(f"CREATE VIEW comments AS FROM '{scratch}/comments/*.parquet'")
    want = [rounded(r) for r in db.execute(SENTIMENT_TOTALS_SQL).fetchall()]
    got = [rounded(r) for r in sentiment_totals(spark.read.parquet(f"{scratch}/comments")).collect()]
    assert Counter(got) == Counter(want) and {r[0] for r in got} == set(range(8))
    assert any(r[0] == 0 and r[1] is None for r in got) and sum(r[0] == 7 for r in got) == 1


@pytest.mark.parametrize("k", [1, 3, 50])
def test_ranked_search_equals_brute_force(spark, k):
    # Made-up comments: repeats, ties, blank and missing texts.
    texts = ["Red fox, red fox", "red", "the fox", "red", None, "...", "blue " * 30 + "fox", "FOX red blue", "nothing here", "fox the"]
    comments = {f"c{i}": t for i, t in enumerate(texts)}
    searches = [("foxes", ["fox", "FOX", "vixen"]), ("colours", ["Red", "blue"]), ("none", ["green"]), (None, ["the"])]
    tokens = {i: re.findall("[a-z0-9_]+", (t or "").lower()) for i, t in comments.items()}
    tokens = {i: t for i, t in tokens.items() if t}
    mean = sum(map(len, tokens.values())) / len(tokens)
    want = []
    for name, terms in searches:
        scores = Counter()
        for term in {t.lower() for t in terms}:
            n = sum(term in t for t in tokens.values())
            for i, t in tokens.items():
                if f := t.count(term):
                    scores[i] += math.log(1 + (len(tokens) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(t) / mean)
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:k]
        want += [(name, rank, i, "v", comments[i], -s) for rank, (s, i) in enumerate(best, 1)]
    stored = spark.createDataFrame([(i, "v", t) for i, t in comments.items()], "id string, video_id string, text string")
    got = ranked_search(stored, spark.createDataFrame(searches, "name string, terms array<string>"), k).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
