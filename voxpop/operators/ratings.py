"""Human ratings: consensus labels and agreement with the scorer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _consensus(kept: DataFrame, label: str) -> DataFrame:
    counts = (kept.where(F.col(label).isNotNull()).groupBy("comment_id", label)
              .agg(F.count(F.lit(1)).alias("votes")))
    ranked = counts.groupBy("comment_id").agg(
        F.sort_array(F.collect_list(F.struct("votes", F.col(label).alias("label"))), asc=False).alias("r"))
    top, second = F.col("r")[0], F.get(F.col("r"), 1)
    unique = second.isNull() | (top["votes"] > second["votes"])
    return ranked.select("comment_id",
                         F.when(unique, top["label"]).alias(label),
                         F.when(unique, top["votes"]).otherwise(F.lit(0)).cast("long").alias(f"{label}_votes"))


def rating_consensus(ratings: DataFrame) -> DataFrame:
    """Per comment: raters kept (latest per rater) and the unique most-voted sentiment and emotion."""
    latest = (ratings.groupBy("comment_id", "rater")
              .agg(F.max_by(F.struct("sentiment", "emotion"), F.struct("rated_at", "rating_id")).alias("r"))
              .select("comment_id", "rater", "r.sentiment", "r.emotion"))
    raters = latest.groupBy("comment_id").agg(F.count(F.lit(1)).alias("raters"))
    out = (raters.join(_consensus(latest, "sentiment"), "comment_id", "left")
           .join(_consensus(latest, "emotion"), "comment_id", "left"))
    return out.select("comment_id", "raters", "sentiment",
                      F.coalesce("sentiment_votes", F.lit(0)).cast("long").alias("sentiment_votes"),
                      "emotion", F.coalesce("emotion_votes", F.lit(0)).cast("long").alias("emotion_votes"))


def agreement(consensus: DataFrame, comments: DataFrame, rated: str, scored: str,
              rated_name: str, scored_name: str) -> DataFrame:
    """Confusion counts between a consensus label and a scored column of the comment table."""
    labelled = consensus.where(F.col(rated).isNotNull()).select("comment_id", F.col(rated).alias(rated_name))
    matched = labelled.join(comments.select(F.col("id").alias("comment_id"), F.col(scored).alias(scored_name)),
                            "comment_id")
    return matched.groupBy(rated_name, scored_name).agg(F.count(F.lit(1)).alias("comments"))


def holdout(comment_id: Column) -> Column:
    """Rated comments kept out of training: MD5 of the id ends in hex 0, 1 or 2."""
    return F.substring(F.md5(comment_id), 32, 1).isin("0", "1", "2")
