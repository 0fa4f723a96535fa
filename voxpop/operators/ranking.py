"""Ranked search: the most relevant comments for a whole table of searches at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxpop.functions.text import tokenize
from voxpop.session import new_work_dir

#: How soon further occurrences of a term stop counting, and how much a long comment is discounted.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def ranked_search(comments: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant comments for each row of ``searches``: its columns but ``terms``, with rank, id, video_id, text and score.

    ``searches`` has the searched words in the array ``terms``; case does not
    matter, and a search without a match gives no row.  Relevance is BM25 over
    all comments with a token: a rare term counts more than a common one, and a
    term in a short comment more than in a long one.  Equal scores are ranked by id.

    Only occurrences of searched terms are shuffled, and every task passes on at
    most ``k`` comments of a search.
    """
    spark, path = comments.sparkSession, new_work_dir(comments.sparkSession, "search-tokens")
    comments.select("id", "video_id", "text", tokenize(F.col("text")).alias("tokens")).where(F.size("tokens") > 0).write.parquet(path)
    documents = spark.read.parquet(path)
    total = documents.agg(F.count(F.lit(1)).alias("comments"), F.avg(F.size("tokens")).alias("length")).first()
    keys = [c for c in searches.columns if c != "terms"]
    wanted = searches.select(F.struct(*keys).alias("search"), F.explode("terms").alias("term")).select("search", F.lower("term").alias("term")).distinct()
    occurrences = documents.select("id", F.size("tokens").alias("length"), F.explode("tokens").alias("term"))
    found = occurrences.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term", "id", "length").agg(F.count(F.lit(1)).alias("f"))
    holding = found.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total.comments) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    discount = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total.length or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + discount)
    scored = found.join(holding, "term").join(wanted, "term").groupBy("search", "id").agg(F.round(F.sum(weight), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), "id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(documents.select("id", "video_id", "text"), "id").select("search.*", F.col("rank").cast("int").alias("rank"), "id", "video_id", "text", "score")
