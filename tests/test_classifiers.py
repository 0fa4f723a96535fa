"""Rating classifiers: accuracy on the holdout, and predictions that ignore the order of stored rows."""

import shutil

import pytest
from pyspark.sql import functions as F

from voxpop.operators.classify import accuracy, holdout_report
from voxpop.plans import ratings


def majority(held):
    counts = [r["count"] for r in held.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_accuracy(spark, data_dir, scale):
    _, held, _ = ratings.emotion_model(spark, f"{data_dir}/{scale}")
    assert accuracy(held) > majority(held) + 0.1


def test_row_order_does_not_matter(spark, medium, scratch):
    names = ("comment_records", "comment_ratings", "sentiment_terms", "entity_terms", "emotion_terms")
    for name in names[2:]:
        shutil.copy(f"{medium}/{name}.parquet", f"{scratch}/{name}.parquet")
    for name in names[:2]:
        spark.read.parquet(f"{medium}/{name}.parquet").repartition(7).orderBy(F.rand(3)).write.parquet(f"{scratch}/{name}.parquet")
    for job in (ratings.emotion_classifier, ratings.sentiment_classifier):
        one, other = job(spark, medium), job(spark, scratch)
        assert one.count() > 0 and one.exceptAll(other).count() == 0 == other.exceptAll(one).count()


def test_report_of_both_models(spark, data_dir):
    report = {r.target: r for r in ratings.classifier_report(spark, f"{data_dir}/sf0.1").collect()}
    assert report["sentiment"].holdout >= 100 and report["sentiment"].correlation >= 0.2
    assert report["emotion"].accuracy > report["emotion"].majority_share + 0.1 and report["emotion"].correlation is None


def test_report_counts_by_hand(spark):
    held = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0)], "label double, prediction double")
    one = holdout_report(held, held.limit(2), "t", ["c", "b", "a"], ordered=True).first()
    assert tuple(one)[:6] == ("t", 2, 5, "b", 0.4, 0.6) and abs(one.correlation + 0.2182178902) < 1e-9
    none = holdout_report(held.limit(0), held, "t", ["c", "b", "a"], ordered=True).first()
    assert tuple(none) == ("t", 5, 0, None, None, None, None)
