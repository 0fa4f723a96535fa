import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voxpop.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> tuple[list[str], list[str]]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def weights(docs, target, longest: int):
    """(words, features, weight) of each text, one feature at a time."""
    def buckets(text):
        return [crc32(f.encode()) % resampling.BUCKETS for f in features(text, longest)[1]]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in (docs, target))
    in_docs, in_target = (sum(c.values()) + resampling.BUCKETS for c in (s, t))
    gain = [math.floor(1000 * math.log((t[b] + 1) * in_docs / ((s[b] + 1) * in_target))) for b in range(resampling.BUCKETS)]
    return [(len(features(text, longest)[0]), len(buckets(text)), sum(gain[b] for b in buckets(text))) for text in docs]


@settings(max_examples=60, deadline=None)
@given(st.binary(max_size=3000), st.lists(st.integers(0, 3000), min_size=2, max_size=20))
def test_checksums_of_parts(data, places):
    places = np.array(sorted(min(p, len(data)) for p in places))
    crc = resampling.Crc32()
    running = crc.running(np.frombuffer(data, np.uint8), places)
    got = crc.between(running[:-1], running[1:], np.diff(places))
    assert got.tolist() == [crc32(data[a:b]) for a, b in zip(places[:-1], places[1:])]


def test_checksums_over_several_scans(monkeypatch):
    monkeypatch.setattr(resampling, "SCAN_BYTES", 1024)
    data = np.random.default_rng(0).integers(0, 256, 4096, dtype=np.uint8)
    places = np.arange(0, 4097, 64)
    crc = resampling.Crc32()
    running = crc.running(data, places)
    assert crc.between(running[:1], running[-1:], np.array([4096])).tolist() == [crc32(data.tobytes())]
    assert len(set(running.tolist())) == len(places)


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_of_odd_texts(table, longest):
    texts = [None, "", "...", "One two, one TWO!", "é one\n\n two", "two", "word" * 400, "a b " * 3000, "end", "One two, one TWO!"]
    target = ["one two three", None, "two  two"]
    docs = table([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, weight int")
    gains = resampling.bucket_gains(docs, table([(t,) for t in target], "text string"), max_words=longest)
    got = resampling.importance_weights(docs, gains, max_words=longest).select("row.doc_id", "row.weight", "n_words", "n_features", "weight").collect()
    assert [tuple(r[2:]) for r in sorted(got)] == weights(texts, target, longest)
    assert {r[1] for r in got} == {5}


def test_draw_ranks_the_highest_scores(table):
    """Ties, repeated and missing ids, and documents that are too short."""
    rows = [(i % 90 if i % 7 else None, 100 * (i % 5), 19 + i % 9) for i in range(400)]
    weighted = table(rows, "doc_id int, weight bigint, n_words bigint").selectExpr("struct(doc_id) as row", "n_words", "weight")
    got = [tuple(r) for r in resampling.draw(weighted, percent=15).select("row.doc_id", "weight", "n_words", "score", "rank").collect()]

    def noise(doc_id):
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))

    assert all(r[3] == r[1] + noise(r[0]) for r in got) and len(got) == 400
    able = sorted((r for r in got if r[2] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = sorted((r for r in got if r[4]), key=lambda r: r[4])
    assert [r[4] for r in drawn] == list(range(1, len(able) * 15 // 100 + 1))
    assert [(r[3], r[0]) for r in drawn] == [(r[3], r[0]) for r in able[:len(drawn)]]


def test_job_on_stored_documents_and_on_none(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows, target = docs.select("doc_id", "text").collect(), [r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    want = {r.doc_id: w[1:] for r, w in zip(rows, weights([r.text for r in rows], target, 1))}
    assert {r.doc_id: (r.n_features, r.weight) for r in resampling.documents_like_benchmark(spark, small).collect()} == want
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{small}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert resampling.documents_like_benchmark(spark, scratch).collect() == []
