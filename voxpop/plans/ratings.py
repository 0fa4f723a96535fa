"""Jobs over human ratings: consensus, agreement with the scorer, learned classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxpop.operators import classify, ratings
from voxpop.plans.tables import scored_comments
from voxpop.schemas import EMOTIONS, SENTIMENT_LABELS
from voxpop.sources.tables import read_table


def rating_consensus(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_consensus(read_table(spark, root, "comment_ratings"))


def scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    return ratings.agreement(rating_consensus(spark, root), scored_comments(spark, root),
                             "sentiment", "sentiment_label", "rated_label", "scored_label")


def emotion_scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    return ratings.agreement(rating_consensus(spark, root), scored_comments(spark, root, emotions=True),
                             "emotion", "most_relevant_emotion", "rated_emotion", "scored_emotion")


def sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A sentiment label for every scoreable comment, learned from ratings."""
    return sentiment_model(spark, root)[0]


def sentiment_model(spark: SparkSession, root: str):
    """The sentiment predictions, the rated holdout with its predictions, and the training rows."""
    return classify.train_and_label(scored_comments(spark, root), rating_consensus(spark, root), "sentiment",
                                    list(SENTIMENT_LABELS), "predicted_label", classify.SENTIMENT_FEATURES, classify.SENTIMENT_ROUNDS)


def emotion_classifier(spark: SparkSession, root: str) -> DataFrame:
    """One of 28 emotions for every scoreable comment, learned from ratings."""
    return emotion_model(spark, root)[0]


def emotion_model(spark: SparkSession, root: str):
    """The emotion predictions, the rated holdout with its predictions, and the training rows."""
    return classify.train_and_label(scored_comments(spark, root, emotions=True), rating_consensus(spark, root), "emotion",
                                    list(EMOTIONS), "predicted_emotion", classify.EMOTION_FEATURES, classify.EMOTION_ROUNDS)


def classifier_report(spark: SparkSession, root: str) -> DataFrame:
    """How well both models do on the comments held out from training."""
    _, held, training = sentiment_model(spark, root)
    sentiment = classify.holdout_report(held, training, "sentiment", list(SENTIMENT_LABELS), ordered=True)
    _, held, training = emotion_model(spark, root)
    return sentiment.unionByName(classify.holdout_report(held, training, "emotion", list(EMOTIONS), ordered=False))


# Expected-result SQL (DuckDB) for the same result, used by the tests.
RATING_CONSENSUS_SQL = """
WITH kept AS (
  SELECT * FROM comment_ratings
  QUALIFY row_number() OVER (PARTITION BY comment_id, rater ORDER BY rated_at DESC, rating_id DESC) = 1),
s AS (SELECT comment_id, sentiment AS label, count(*) AS votes FROM kept WHERE sentiment IS NOT NULL
      GROUP BY ALL),
e AS (SELECT comment_id, emotion AS label, count(*) AS votes FROM kept WHERE emotion IS NOT NULL
      GROUP BY ALL),
s_top AS (SELECT comment_id, CASE WHEN count(*) FILTER (WHERE votes = mx) = 1
                                 THEN arg_max(label, votes) END AS label,
                 CASE WHEN count(*) FILTER (WHERE votes = mx) = 1 THEN max(votes) ELSE 0 END AS votes
          FROM (SELECT *, max(votes) OVER (PARTITION BY comment_id) AS mx FROM s) GROUP BY comment_id),
e_top AS (SELECT comment_id, CASE WHEN count(*) FILTER (WHERE votes = mx) = 1
                                 THEN arg_max(label, votes) END AS label,
                 CASE WHEN count(*) FILTER (WHERE votes = mx) = 1 THEN max(votes) ELSE 0 END AS votes
          FROM (SELECT *, max(votes) OVER (PARTITION BY comment_id) AS mx FROM e) GROUP BY comment_id)
SELECT k.comment_id, k.raters, s_top.label AS sentiment, coalesce(s_top.votes, 0) AS sentiment_votes,
       e_top.label AS emotion, coalesce(e_top.votes, 0) AS emotion_votes
FROM (SELECT comment_id, count(*) AS raters FROM kept GROUP BY comment_id) k
LEFT JOIN s_top USING (comment_id) LEFT JOIN e_top USING (comment_id)
"""
