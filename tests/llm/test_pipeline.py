"""The pipeline on a small corpus with planted junk, copies, shared passages and benchmark text."""

import random
from collections import Counter

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(4000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    clean = [prose(rng.randint(80, 300)) for _ in range(120)]
    junk = ["!!! ".join(rng.choices(vocabulary[:40], k=120)).upper() for _ in range(60)]
    copies = [clean[0], clean[0] + " end"]
    shared, item = prose(60), prose(25)
    passages = [f"{prose(100)} {shared}\n{prose(100)}" for _ in range(3)]
    leak = f"{prose(90)} {item.upper()} {prose(90)}"
    texts = [*clean, *junk, *copies, *passages, leak]
    spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")

    docs, kept = spark.read.parquet(scratch + "/documents.parquet"), {}
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "encoding":
            assert docs.columns == columns
    first_junk, first_copy, first_passage, leak_id = 120, 180, 182, 185
    assert not set(range(first_junk, first_copy)) & set(kept["quality"])
    assert len(set(range(120)) & set(kept["quality"])) >= 115
    assert not {180, 181} & set(kept["near_duplicates"])
    for i in range(first_passage, leak_id):
        assert shared not in kept["repeated_passages"][i].text and len(kept["repeated_passages"][i].text.split()) == 200
    assert leak_id in kept["repeated_passages"] and leak_id not in kept["benchmark"]
    assert set(kept["encoding"]) == set(kept["benchmark"])
    assert all(r.n_tokens * 4 == len(r.token_ids) > 0 for r in kept["encoding"].values())
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(kept["encoding"])


def test_one_row_of_each_text_stays_when_ids_are_repeated_or_missing(spark, scratch):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(4000)]
    a, b, c, d, e, f = (" ".join(rng.choices(vocabulary, k=90)) for _ in range(6))  # made-up texts
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (5, c), (6, d), (6, e), (7, d), (None, f)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    stay = spark.createDataFrame([(1, a), (None, b), (5, c), (6, d), (6, e), (None, f)], "doc_id long, text string")
    found, expected = ([(r.doc_id, r.ids_sha256) for r in encoded.collect()]
                       for encoded in (corpus_pipeline.run(spark, scratch), corpus_pipeline.encode(spark, stay, scratch)))
    assert Counter(found) == Counter(expected) and len(set(expected)) == 6
