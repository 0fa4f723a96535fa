"""Training shards hold every document's tokens once, at the places that the permutation gives."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxpop.llm import training_order


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4096, 70_001])
def test_places_are_a_permutation(size):
    places = training_order.permuted(np.arange(size), size, key=5)
    assert sorted(places) == list(range(size))
    if size > 100:
        assert (places != training_order.permuted(np.arange(size), size, key=6)).mean() > 0.9
        assert abs(np.corrcoef(places, np.arange(size))[0, 1]) < 0.2


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(training_order, "BATCH_TOKENS", 60)
    texts = [None, "", "one\ntwo\r\n", "Ünï 😀 \x00 x", *(f"text {i} " * (i % 40) for i in range(150))]
    docs = scratch + "/docs"
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, place string").repartition(3).write.parquet(docs)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    training_order.write_training_order(spark.read.parquet(docs), ranks, scratch + "/out", sequence_tokens=16, shard_slots=50)
    rows = training_order.read_training_order(spark, scratch + "/out", sequence_tokens=16).collect()
    assert all(r.shard == r.slot // 50 and len(r.tokens) == 32 for r in rows)
    by_slot = {r.slot: r for r in rows}
    assert len(by_slot) == len(rows)
    parts = spark.read.parquet(docs).groupBy(F.spark_partition_id().alias("p")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")).orderBy("p").collect()
    size = sum(-(-r.n // 16) for r in parts)
    ordered = [by_slot[s] for s in training_order.permuted(np.arange(size), size, key=1) if s in by_slot]
    stream = np.frombuffer(b"".join(r.tokens for r in ordered), "<u2")
    with open(ranks, "rb") as source:
        encoder = training_order.PieceEncoder(source.read())
    ends = np.flatnonzero(stream == encoder.separator)
    found = [encoder.encoding.decode(stream[a:b].tolist()) for a, b in zip([0, *(ends[:-1] + 1)], ends)]
    assert sorted(f for f in found if f) == sorted(t for t in texts if t)
    for number, row in enumerate(ordered):
        text_number = int(np.sum(ends < number * 16))
        if found[text_number]:
            assert found[text_number] == texts[row.doc_id]


def test_the_nth_sequence_is_found_by_the_index(spark, scratch):
    # Repeated rows and rows without an id are written like any others.
    rows = [(None if i % 7 == 0 else i // 2, f"text {i // 2} " * (i % 40)) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(scratch + "/docs")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    training_order.write_training_order(spark.read.parquet(scratch + "/docs"), ranks, scratch + "/out", sequence_tokens=16, shard_slots=30)
    written = training_order.read_training_order(spark, scratch + "/out", sequence_tokens=16).orderBy("slot").collect()
    index = training_order.sequence_index(spark, scratch + "/out", sequence_tokens=16).collect()
    assert len(index) > 3 and sum(r.records for r in index) == len(written) and -1 in {r.doc_id for r in written}
    size = training_order.record_bytes(16)
    for number, sequence in enumerate(written):
        (shard,) = [r for r in index if r.first <= number < r.first + r.records]
        with open(shard.path.removeprefix("file:"), "rb") as source:
            source.seek((number - shard.first) * size)
            record = source.read(size)
        assert int.from_bytes(record[:8], "little") == sequence.slot and record[16:-1] == sequence.tokens


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    assert training_order.documents_in_training_order(spark, scratch).collect() == []
    training_order.write_training_order(spark.read.parquet(scratch + "/documents.parquet"),
                                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), scratch + "/out")
    assert training_order.read_training_order(spark, scratch + "/out").collect() == []
    assert training_order.sequence_index(spark, scratch + "/out").collect() == []


def test_pieces_are_encoded_like_whole_texts():
    rng = random.Random(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as source:
        encoder = training_order.PieceEncoder(source.read())
    letters = [*"abcXYZ 012 \n\t\r'_-.!éßĀɏ½²ªº\x1c\x85\xa0", "'s", "'ll", "'re", "中", "😀", "Ⅷ", "  "]
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 25)))
        ids = np.frombuffer(encoder.encode(text), "<u2").tolist()
        assert ids == [*encoder.encoding.encode_ordinary(text), encoder.separator], repr(text)
