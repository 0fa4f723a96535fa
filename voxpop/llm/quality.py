"""Text quality by compression against examples of good and bad text.

Two zstandard dictionaries are built from labelled documents, one from good and
one from bad text.  A text that is well compressed with the dictionary of good
text, compared with that of bad text, reads like good text.  The size
difference per byte, together with how compressible the text is at all
(repetition), is calibrated to a probability on labelled documents that no
dictionary has seen.

A dictionary helps only until a text's own words take its place.  So a text is
compressed in short blocks, each with the dictionary afresh, and a long one is
judged like its average block.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.llm.labelled import fit_logistic, is_held_out, logistic, training_sample
from voxpop.llm.rows import annotate

#: Labelled documents of each class that the model learns from at most.
SAMPLE_PER_CLASS = 2_000
#: Bytes of example text in each dictionary.
DICTIONARY_BYTES = 112_000
#: Longest block of a text that is compressed at once, in bytes.
BLOCK_BYTES = 4_000
#: Documents that a dictionary takes an excerpt from.
EXCERPTS = 600
#: Score from which a document is kept.
KEEP_FROM = 0.3


class CompressionModel:
    """Dictionaries of good and bad text, and the calibration of their difference."""

    def __init__(self, good: bytes, bad: bytes, weights=None):
        self.good, self.bad, self.weights = good, bad, weights

    def features(self):
        """A function from a text's bytes to its size difference, compressibility and length, as an average over its blocks."""
        import zstandard

        def sizes(examples: bytes):
            if not examples:
                return zstandard.ZstdCompressor(level=3)
            content = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            return zstandard.ZstdCompressor(dict_data=content)

        good, bad = sizes(self.good), sizes(self.bad)

        def measure(text: bytes) -> tuple[float, float, float, float]:
            count = max(1, math.ceil(len(text) / BLOCK_BYTES))
            blocks = [text[a:b] for a, b in pairwise(len(text) * i // count for i in range(count + 1))]
            size = len(text) + 20 * count
            with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in (good, bad))
            least = min(with_good, with_bad)
            return 10 * (with_bad - with_good) / size, least / size, math.log(size / least), math.log(size / count) / 10

        return measure


def fit_compression_model(sample: list[tuple[str, int]]) -> CompressionModel:
    """Fit on (text, label) rows: half of them fill the dictionaries, the others calibrate the score.

    With no rows, or rows of one class only, every text gets the same score.
    """
    examples = {0: [], 1: []}
    rest = []
    for number, (text, label) in enumerate(sample):
        if number % 2:
            rest.append((text.encode(), label))
        else:
            examples[label].append(text.encode())

    def content(texts: list[bytes]) -> bytes:
        share = DICTIONARY_BYTES // max(1, min(len(texts), EXCERPTS))
        middles = [max(0, (len(t) - share) // 2) for t in texts]
        return b"\n".join(t[at:at + share] for t, at in zip(texts, middles))[:DICTIONARY_BYTES]

    model = CompressionModel(content(examples[1]), content(examples[0]))
    measure = model.features()
    model.weights = fit_logistic([measure(t) for t, _ in rest] or [(0.0, 0.0, 0.0, 0.0)], [y for _, y in rest] or [1], ridge=1e-5)
    return model


def score_quality(docs: DataFrame, model: CompressionModel, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is good, to each row.

    Returns a struct ``row`` with the document's columns (or those in ``keep``)
    and the score.  A null text counts as an empty one, which gets the score
    that its length suggests.  A narrow map over whole texts.
    """
    def start():
        measure, weights = model.features(), model.weights

        def score(texts):
            import numpy as np

            x = np.array([(*measure((t.as_py() or "").encode()), 1.0) for t in texts])
            return [logistic(x @ weights)]

        return score

    return annotate(docs, text_col, "score double", start, keep)


def quality_model(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """The model learnt from labelled documents that are not held out."""
    return fit_compression_model(training_sample(docs, labels, "quality", SAMPLE_PER_CLASS))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score and verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("row.doc_id", is_held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
