"""Quality, line and toxicity models: held-out accuracy on stored documents, and odd rows."""

import re
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from voxpop.llm import labelled, line_quality, quality, toxicity

ODD = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "word " * 30_000, "x"), (5, "A\n\nA\nb $", None), (5, "A\n\nA\nb $", None)]
SCHEMA = "doc_id long, text string, score string"


def share_right(spark, root, job, label, predicted="predicted"):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = job(spark, root).join(labels, "doc_id").where(labelled.is_held_out("doc_id")).select(F.col(predicted).cast("int"), label).collect()
    right = {y: [p == t for p, t in rows if t == y] for y in (0, 1)}
    return [sum(r) / len(r) for r in right.values()]


@pytest.mark.parametrize("job,label,least", [
    (quality.document_quality, "quality", (0.85, 0.97)), (toxicity.document_toxicity, "toxic", (0.97, 0.85))])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    found = share_right(spark, f"{data_dir}/sf0.1", job, label)
    assert found[0] >= least[0] and found[1] >= least[1]


def test_long_documents_are_judged_by_all_their_text(spark, table, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = quality.quality_model(docs, labels)
    measure = model.features()
    held_out = docs.join(labels, "doc_id").where(labelled.is_held_out("doc_id") & (F.length("text") > 0))
    texts = {y: [r.text for r in held_out.where(F.col("quality") == y).orderBy("doc_id").select("text").collect()] for y in (0, 1)}
    long = {y: "\n".join(t) for y, t in texts.items()}
    for y, sign in ((0, -1), (1, 1)):
        assert len(long[y]) > 100_000
        single = median(sign * measure(t.encode())[0] for t in texts[y])
        assert sign * measure(long[y].encode())[0] > single / 2 > 0
    rows = quality.score_quality(table([(y, long[y]) for y in long], "doc_id long, text string"), model).collect()
    assert {r.row.doc_id: int(r.score >= quality.KEEP_FROM) for r in rows} == {0: 0, 1: 1}


def test_odd_rows_get_a_score(table):
    sample = [("good plain words of prose number %d" % i, 1) for i in range(40)] + [("SHOUT!!! idiot %d" % i, 0) for i in range(40)]
    docs = table(ODD, SCHEMA)
    for model, score in ((quality.fit_compression_model(sample), quality.score_quality),
                         (toxicity.fit_toxicity_model([(t, 1 - y) for t, y in sample]), toxicity.score_toxicity),
                         (quality.fit_compression_model([]), quality.score_quality), (toxicity.fit_toxicity_model([]), toxicity.score_toxicity)):
        rows = score(docs, model).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
        assert Counter(r.row.score for r in rows) == Counter(x[2] for x in ODD)
        assert score(docs.where("false"), model).collect() == []


def test_toxic_spans_are_character_ranges(table):
    # Made-up labelled texts: one word marks the toxic ones.
    sample = [(f"été w{i} w{i + 1} idiot w{i % 7}", 1) if i % 2 else (f"été w{i} w{i + 1} fine w{i % 7}", 0) for i in range(400)]
    sample = sample[::2] + sample[1::2]
    text = "Été 😀 w3, IDIOT! fine"
    row = toxicity.score_toxicity(table([(1, text)], "doc_id long, text string"), toxicity.fit_toxicity_model(sample)).first()
    assert [text[s["first"]:s["after"]] for s in row.spans] == ["IDIOT"] and row.score > 0.5


def measures(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, seen, duplicates = word.findall(text), set(), 0
    for line in text.split("\n"):
        if word.search(line):
            duplicates += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_base_measures(table, spark, small):
    texts = {i: t or "" for i, t, _ in ODD} | {1000 + r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    model = line_quality.fit_line_model([("plain prose here.\n" * 3, 1), ("BUY!!! NOW!!!\n" * 3, 0)] * 20)
    rows = line_quality.judge_lines(table(list(texts.items()), "doc_id long, text string"), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measures(texts[r.row.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.kept and r.base_failed)


def test_good_documents_are_kept_and_bad_ones_are_not(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    judged = line_quality.document_line_quality(spark, root).where("not base_failed").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    kept = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert kept.get((1, True), 0) >= 0.99 * (kept.get((1, True), 0) + kept.get((1, False), 0))
    assert kept.get((0, False), 0) >= 0.95 * (kept.get((0, True), 0) + kept.get((0, False), 0))
