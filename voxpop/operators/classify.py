"""Text classifiers learned from human ratings with Spark ML.

Features come from the comment text only: the lexicon evidence that the scorer
computes.  A multinomial logistic regression is trained on the rated comments
outside the holdout and then labels every scoreable comment.  Training starts
from the labels' frequencies.  Where several numbers of rounds are given,
cross-validation on the training comments alone chooses one; no rounds leave
the frequencies, so a model that text does not improve falls back to the most
frequent label.

Training rows are dealt and sorted by a hash of their id, so the same comments
stored in another order give the same model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.functions.text import is_scoreable
from voxpop.operators.ratings import holdout
from voxpop.schemas import EMOTIONS
from voxpop.session import checkpoint_root

SENTIMENT_FEATURES = ("sentiment_total", "sentiment_score")
EMOTION_FEATURES = tuple(EMOTIONS)
#: Training rounds to choose from: ratings follow a comment's emotions well, its sentiment only loosely.
EMOTION_ROUNDS, SENTIMENT_ROUNDS = (20,), (0, 20)
PENALTY = 0.05
FOLDS = 2


def text_features(comments: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Scoreable comments with their features as one vector; missing evidence counts as 0."""
    known = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]
    rows = comments.where(is_scoreable(F.col("text"))).select("id", *known)
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("id", "features")


def rated(featured: DataFrame, consensus: DataFrame, label: str, labels: list[str]) -> DataFrame:
    """Featured comments that have a consensus label, as its number; materialised in the shared folder."""
    checkpoint_root(featured.sparkSession)
    number = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label)) - 1
    known = consensus.select(F.col("comment_id").alias("id"), number.cast("double").alias("label")).where("label >= 0")
    return featured.join(known, "id").repartition("id").sortWithinPartitions("id").checkpoint()


def _fit(rows: DataFrame, rounds: int):
    return LogisticRegression(maxIter=rounds, regParam=PENALTY, family="multinomial").fit(rows)


def accuracy(predicted: DataFrame) -> float:
    """Share of rows whose prediction is their label."""
    return predicted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0


def chosen_rounds(training: DataFrame, choices: tuple[int, ...]) -> int:
    """The number of rounds with the best cross-validated accuracy; of equals, the smallest."""
    if len(choices) == 1:
        return choices[0]
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS))
    scores = {n: sum(accuracy(_fit(training.where(fold != k), n).transform(training.where(fold == k))) for k in range(FOLDS))
              for n in choices}
    return max(choices, key=lambda n: (round(scores[n], 9), -n))


def train_and_label(comments: DataFrame, consensus: DataFrame, label: str, labels: list[str], output: str,
                    features: tuple[str, ...], rounds: tuple[int, ...]):
    """(predictions, held, training): a label for every scoreable comment, the rated holdout with its predictions, and the training rows.

    ``comments`` are scored comments, ``consensus`` the rating consensus.  Needs
    ratings of two labels or more outside the holdout.
    """
    featured = text_features(comments, features)
    data = rated(featured, consensus, label, labels)
    training = data.where(~holdout(F.col("id")))
    model = _fit(training, chosen_rounds(training, rounds))
    names = F.array(*[F.lit(x) for x in labels])
    predicted = model.transform(featured).select("id", F.element_at(names, F.col("prediction").cast("int") + 1).alias(output))
    return predicted, model.transform(data.where(holdout(F.col("id")))), training


def holdout_report(held: DataFrame, training: DataFrame, target: str, labels: list[str], *, ordered: bool) -> DataFrame:
    """One row: how well a model does on its holdout, against always guessing the commonest label.

    ``ordered`` labels are also numbered and correlated with the predictions;
    without a holdout, or where either side does not vary, there is no correlation.
    """
    names = F.array(*[F.lit(x) for x in labels])
    counts = held.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hits"))
    name = F.element_at(names, F.col("label").cast("int") + 1)
    common = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("holdout"), F.sum("hits").alias("hits"),
                        F.min(F.struct((-F.col("n")).alias("n"), name.alias("label"))).alias("most")).first()
    spread = held.agg(F.stddev_pop("label"), F.stddev_pop("prediction")).first()
    correlation = held.agg(F.corr("label", "prediction")).first()[0] if ordered and all(spread) else None
    share = [x / common.holdout if common.holdout else None for x in (-common.most.n if common.most else 0, common.hits or 0)]
    row = (target, training.count(), common.holdout, common.most.label if common.most else None, *share, correlation)
    return held.sparkSession.createDataFrame([row], "target string, training bigint, holdout bigint, majority_label string, majority_share double, accuracy double, correlation double")
