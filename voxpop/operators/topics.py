"""Topics of the discussion: groups of entities that commenters name together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxpop.operators.reports import entity_cooccurrence
from voxpop.session import checkpoint_root, new_work_dir

LINKS, ROUNDS = 3, 20


def entity_links(counts: DataFrame, together: DataFrame, links: int = LINKS) -> DataFrame:
    """(entity, other, weight) both ways, between each entity and those whose comments overlap most with its own."""
    both = together.select(F.struct(F.col("name_a").alias("name"), F.col("type_a").alias("type")).alias("entity"),
                           F.struct(F.col("name_b").alias("name"), F.col("type_b").alias("type")).alias("other"), F.col("comments").alias("weight"))
    ways = both.unionByName(both.select(F.col("other").alias("entity"), F.col("entity").alias("other"), "weight"))
    sizes = [counts.select(F.col("entity").alias(key), F.col("comments").alias(name)) for key, name in (("entity", "own"), ("other", "others"))]
    overlap = F.col("weight") / (F.col("own") + F.col("others") - F.col("weight"))
    order = Window.partitionBy("entity").orderBy(overlap.desc(), "other")
    chosen = (ways.join(sizes[0], "entity").join(sizes[1], "other").withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= links).select("entity", "other", "weight"))
    return chosen.unionByName(chosen.select(F.col("other").alias("entity"), F.col("entity").alias("other"), "weight")).distinct()


def entity_topics(enriched: DataFrame, *, links: int = LINKS, rounds: int = ROUNDS) -> DataFrame:
    """Every entity with its topic, which is named after its most discussed entity.

    ``enriched`` has a comment's ``entities``.  Each entity starts as a topic of
    its own.  In every round all of them at once join the topic that their links
    weigh most for; their own topic counts as their heaviest link on top, and of
    equals the smallest name wins, so the order of rows does not matter.
    """
    spark, path = enriched.sparkSession, new_work_dir(enriched.sparkSession, "topics")
    checkpoint_root(spark)
    enriched.select("id", "entities").where(F.size("entities") > 0).write.parquet(f"{path}/entities")
    named = spark.read.parquet(f"{path}/entities")
    each = named.select("id", F.explode("entities").alias("e")).select("id", F.struct("e.name", "e.type").alias("entity"))
    each.groupBy("entity").agg(F.count_distinct("id").alias("comments")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    entity_links(counts, entity_cooccurrence(named), links).write.parquet(f"{path}/links")
    linked = spark.read.parquet(f"{path}/links")
    heaviest = linked.groupBy("entity").agg(F.max("weight").alias("weight"))
    labels = counts.select("entity", F.col("entity").alias("label"))
    for _ in range(rounds):
        votes = linked.join(labels.select(F.col("entity").alias("other"), "label"), "other").select("entity", "label", "weight")
        own = labels.join(heaviest, "entity", "left").select("entity", "label", F.coalesce("weight", F.lit(0)).alias("weight"))
        sums = votes.unionByName(own).groupBy("entity", "label").agg(F.sum("weight").alias("weight"))
        best = sums.groupBy("entity").agg(F.min(F.struct((-F.col("weight")).alias("lighter"), "label")).alias("best"))
        after = best.join(labels.withColumnRenamed("label", "before"), "entity").select(
            "entity", F.col("best.label").alias("label"), (F.col("best.label") != F.col("before")).alias("changed")).checkpoint()
        labels = after.select("entity", "label")
        if after.where("changed").isEmpty():
            break
    members = labels.join(counts, "entity")
    topics = members.groupBy("label").agg(F.min(F.struct((-F.col("comments")).alias("fewer"), "entity")).alias("first"))
    return members.join(topics, "label").select(
        F.col("entity.name").alias("entity_name"), F.col("entity.type").alias("entity_type"), "comments",
        F.col("first.entity.name").alias("topic_name"), F.col("first.entity.type").alias("topic_type"))
