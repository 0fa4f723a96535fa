import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxpop.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank int"


def nearest(rows, asked, count):
    """Brute force: {query: [(id, cosine), ...]} over (id, vector) pairs."""
    able = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    units = {(i, v): np.array(v) / np.linalg.norm(v) for i, v in able}
    found = {}
    for query, vector in able:
        if asked(query):
            others = [(-round(float(units[query, vector] @ units[i, v]), 9), i) for i, v in able if i != query and len(v) == len(vector)]
            found[query] = [(i, -s) for s, i in sorted(others)[:count]]
    return {q: found[q] for q in found if found[q]}


def answers(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.id, round(r.score, 9)))
        assert r["rank"] == len(got[r.query_id])
    return got


def numbers(*values):
    return [float(np.float32(v)) if v is not None else None for v in values]


def test_odd_vectors(table):
    """Few vectors, so every answer is complete: copies, ties, opposites, other lengths, and vectors without a direction."""
    vectors = [numbers(1, 2, 3), numbers(1, 2, 3), numbers(1, 2, 3), numbers(2, 4, 6), numbers(-1, -2, -3), numbers(0, 0, 1), numbers(0, 0, 0),
               None, [], numbers(1, None, 2), [1.0, float("nan"), 2.0], [float("inf"), 1.0, 2.0], numbers(3, 4), numbers(1e-30, 0, 1e-30)]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)] + [(None, numbers(1, 2, 3), "x", 1), (0, numbers(1, 2, 3), "x", 1)]
    got = answers(neighbours.nearest_vectors(table(rows, SCHEMA), F.col("vec_id") % 2 == 0, count=3))
    assert got == nearest(rows, lambda i: i % 2 == 0, 3)


def test_no_vectors(table):
    assert neighbours.nearest_vectors(table([], SCHEMA), F.col("vec_id") >= 0).collect() == []


def test_blocks_and_a_common_vector(table, monkeypatch):
    """With buckets cut into blocks and every axis tried, the answers are those of brute force."""
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    rng = np.random.default_rng(5)
    rows = [(i, numbers(*(rng.normal(size=8) if i % 3 else np.arange(8.0))), "x", 1) for i in range(300)]
    found = neighbours.nearest_vectors(table(rows, SCHEMA), F.col("vec_id") % 50 == 0, tables=1, probes=16)
    assert answers(found) == nearest(rows, lambda i: i % 50 == 0, 5)


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_recall_on_stored_embeddings(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    want = nearest(rows, lambda i: i % 50 == 0, 5)
    got = answers(neighbours.neighbours_of_embeddings(spark, root).withColumnRenamed("vec_id", "id"))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)
