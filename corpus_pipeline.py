"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, tables folder).  All but the last
return the columns they were given, with the texts and rows that they keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.llm.bpe import encode_texts
from voxpop.llm.decontaminate import find_benchmark_passages
from voxpop.llm.quality import KEEP_FROM, quality_model, score_quality
from voxpop.llm.repeated_passages import remove_repeated_passages
from voxpop.llm.simhash import near_duplicate_groups
from voxpop.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the compression classifier, learnt from the stored labels, rejects."""
    model = quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= KEEP_FROM).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each near-duplicate group, keep one row: one with the smallest id, or any if none has an id.

    Ids may be missing or repeated, so every row is first stored under a key of its own.
    """
    path = new_work_dir(spark, "keyed-rows")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_groups(rows.select("key", "row.text"), id_col="key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = groups.join(rows.select("key", "row.doc_id"), "key").groupBy("component_id").agg(F.min_by("key", order).alias("key"))
    copies = groups.select("key").join(kept, "key", "left_anti")
    return rows.join(copies, "key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that also occur elsewhere; a document that held nothing else goes."""
    cut = remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0").select("row.*")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain passages of the stored benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(F.size("hit_spans") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The ids of every text (little-endian, four bytes each), with digests of the ids and of the decoded text."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"), "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's table is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
