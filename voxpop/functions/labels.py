"""Sentiment labels from scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentiment_label(score: Column) -> Column:
    """Five labels whose boundaries close towards neutral; NULL and NaN give NULL.

    Scores are compared as doubles: 0.6 is positive, 0.2 and -0.2 are neutral,
    -0.6 is negative.
    """
    s = score.cast("double")
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
        .when(s > 0.6, "very positive")
        .when(s > 0.2, "positive")
        .when(s >= -0.2, "neutral")
        .when(s >= -0.6, "negative")
        .otherwise("very negative")
    )
