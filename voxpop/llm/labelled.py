"""Bounded training samples of labelled documents, and calibration of scores."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest text, in bytes, that a training sample takes; scoring has no such limit.
SAMPLE_TEXT_BYTES = 50_000


def is_held_out(id_col: str) -> F.Column:
    """Whether a document's label is kept from training: one id in five, by its checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, *,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """(text, label) of at most ``per_class`` documents of each label that are not held out.

    Which ones is decided by a hash of the id, so the same rows in another
    order give the same sample.  Rows without a label or text are left out, and
    of texts that are copies of each other, or nearly, the sample keeps one.
    """
    usable = (labels.where(F.col(label_col).isin(0, 1) & ~is_held_out(id_col))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
              .withColumn("rank", F.xxhash64("id")))
    chosen = usable.where("label = 0").orderBy("rank", "id").limit(per_class).unionByName(
        usable.where("label = 1").orderBy("rank", "id").limit(per_class))
    texts = docs.where(F.octet_length(text_col).between(1, SAMPLE_TEXT_BYTES)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("rank", "id", "text", "label").collect()
    rows = sorted(rows, key=lambda r: (r.rank, str(r.id), r.text))
    return [(r.text, r.label) for r in {sketch(r.text): r for r in reversed(rows)}.values()][::-1]


def sketch(text: str) -> int:
    """A number that near copies of a text mostly share: the least checksum of its five-word windows."""
    words = text.encode().split()
    return min(zlib.crc32(b" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4)))


def fit_logistic(features, labels, ridge: float = 1e-3, rounds: int = 50):
    """Weights of a ridge logistic regression by Newton steps; the last one is the intercept."""
    import numpy as np

    x = np.column_stack([features, np.ones(len(features))])
    y = np.asarray(labels, float)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = logistic(x @ weights)
        slope = x.T @ (p - y) + ridge * len(y) * weights
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + ridge * len(y) * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(x):
    """The logistic function, without overflow."""
    import numpy as np

    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
