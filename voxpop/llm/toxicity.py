"""Toxic spans and document scores by a linear-chain conditional random field.

Labels say which documents are toxic, not where.  A word that is much more
common in toxic documents than in others labels its occurrences there as toxic;
so does a common beginning, which catches a stem under any ending.  The field
learns from these labelled tokens, so that a token is judged by its word, its
beginnings and its neighbours.  Forward-backward gives every token's marginal; a
document's score is calibrated from how many toxic tokens it is expected to
hold and how sure the surest one is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.llm import crf, tokens
from voxpop.llm.labelled import fit_logistic, is_held_out, logistic, training_sample
from voxpop.llm.rows import annotate

#: Labelled documents of each class that the model learns from at most.
SAMPLE_PER_CLASS = 1_500
#: Documents that must hold a word before it can label tokens or have a weight of its own.
LEAST_DOCUMENTS = 4
#: Share of the toxic documents that a labelling word must be found in.
LEAST_SHARE = 0.02
#: How many times as common in toxic documents a labelling word must be.
TIMES_AS_COMMON = 20
#: Marginal from which a token belongs to a reported span, and score from which a document is toxic.
TOXIC_FROM = 0.5

WORD_BYTES = rb"[0-9A-Za-z\x80-\xff]"
#: Lengths, in bytes, of the beginnings by which a word is known besides the word itself.
BEGINNINGS = (4, 5, 6)


class ToxicityModel:
    """Word weights, transition weights, and the calibration of document scores."""

    def __init__(self, words, weights, transitions):
        self.words, self.weights, self.transitions = words, weights, transitions
        self.calibration = None

    def marginals(self, texts):
        """Token marginals, their byte ranges, the tokens before each text, and the texts' bytes and bounds."""
        import numpy as np

        data, offsets = tokens.text_bytes(texts)
        starts, ends, before = tokens.word_bounds(data, offsets, tokens.byte_table(WORD_BYTES))
        known = feature_numbers(token_features(data, starts, ends), self.words)
        first = np.unique(before[:-1][before[:-1] < len(starts)])
        shares, _ = crf.marginals(self.weights[known].sum(0), first, self.transitions)
        return shares, starts, ends, before, data, offsets

    def features(self, shares, before):
        """Per document: expected toxic tokens (on a log scale) and the largest marginal."""
        import numpy as np

        total = np.concatenate([[0.0], np.cumsum(shares)])
        expected = total[before[1:]] - total[before[:-1]]
        largest = np.zeros(len(before) - 1)
        full = np.flatnonzero(before[1:] > before[:-1])
        if len(full):
            largest[full] = np.maximum.reduceat(shares, before[:-1][full])
        return np.column_stack([np.log1p(np.maximum(expected, 0)), largest])


def token_features(data, starts, ends):
    """A row of hashes for the words, with A-Z lower-cased, and one for each length of beginning; 0 where a word is shorter."""
    import numpy as np

    upper = (data >= 65) & (data <= 90)
    data = data + 32 * upper.astype(np.uint8)
    first, sizes = tokens.lanes(data)[starts], ends - starts
    rows = [tokens.word_hashes(data, starts, ends)]
    for length in BEGINNINGS:
        begins = tokens.mixed(first & np.uint64((1 << 8 * length) - 1), np.array([length], np.uint64))
        rows.append(np.where(sizes >= length, begins, np.uint64(0)))
    return np.stack(rows)


def feature_numbers(hashes, known):
    """Position of each hash in the sorted vocabulary, counted from 1; 0 if it isn't there."""
    import numpy as np

    if not len(known):
        return np.zeros(hashes.shape, np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def fit_toxicity_model(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on (text, label) rows: half of them teach the field, the others calibrate document scores.

    Without rows of both classes every document gets the same score.
    """
    import numpy as np
    import pyarrow as pa

    taught, rest = sample[::2], sample[1::2]
    data, offsets = tokens.text_bytes(pa.array([t for t, _ in taught], pa.string()))
    starts, ends, before = tokens.word_bounds(data, offsets, tokens.byte_table(WORD_BYTES))
    hashes = token_features(data, starts, ends)
    document = np.repeat(np.arange(len(taught)), np.diff(before))
    toxic = np.array([y for _, y in taught], bool)

    words, numbers = np.unique(hashes, return_inverse=True)
    numbers = numbers.reshape(hashes.shape)
    once = np.unique(numbers * max(len(taught), 1) + document)
    word_of, toxic_of = once // max(len(taught), 1), toxic[once % max(len(taught), 1)]
    with_word = [np.bincount(word_of[toxic_of == t], minlength=len(words)) for t in (False, True)]
    shares = [(n + 0.5) / (np.sum(toxic == t) + 1) for n, t in zip(with_word, (False, True))]
    telling = (with_word[1] >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic.sum())) & (shares[1] > TIMES_AS_COMMON * shares[0]) & (words > 0)
    labels = telling[numbers].any(0) & toxic[document]

    words = words[(with_word[0] + with_word[1] >= LEAST_DOCUMENTS) & (words > 0)]
    known = feature_numbers(hashes, words)
    first = np.unique(before[:-1][before[:-1] < len(starts)])
    weights, transitions = np.zeros(len(words) + 1), np.zeros((2, 2))
    if len(document):
        weights, transitions = crf.fit(
            lambda w: w[known].sum(0), lambda r: np.bincount(known.ravel(), np.tile(r, len(known)), minlength=len(words) + 1),
            labels, first, len(words) + 1)
    model = ToxicityModel(words, weights, transitions)
    shares, _, _, before, _, _ = model.marginals(pa.array([t for t, _ in rest] or [""], pa.string()))
    model.calibration = fit_logistic(model.features(shares, before), [y for _, y in rest] or [0], ridge=1e-5)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``spans``, where it is.

    Returns a struct ``row`` with the document's columns (or those in ``keep``),
    the score, and the character ranges (end exclusive) of neighbouring toxic
    words.  A null, empty or wordless text has no spans and the score of a text
    without toxic words.  Whole texts are scored, one row at a time.
    """
    def start():
        def score(texts):
            import numpy as np

            shares, starts, ends, before, data, offsets = model.marginals(texts)
            scores = logistic(np.column_stack([model.features(shares, before), np.ones(len(texts))]) @ model.calibration)
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            hits = np.flatnonzero(shares >= TOXIC_FROM)
            if len(hits):
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                owner = np.searchsorted(before, hits, side="right") - 1
                shift = characters[offsets[owner]]
                last = -2
                for hit, doc, a, b in zip(hits.tolist(), owner.tolist(), (characters[starts[hits]] - shift).tolist(),
                                          (characters[ends[hits]] - shift).tolist()):
                    if hit == last + 1 and spans[doc]:
                        spans[doc][-1]["after"] = b
                    else:
                        spans[doc].append({"first": a, "after": b})
                    last = hit
            return scores, spans

        return score

    return annotate(docs, text_col, "score double, spans array<struct<first:int,after:int>>", start, keep)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score and verdict for every document, learnt from labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity_model(training_sample(docs, spark.read.parquet(f"{root}/labels.parquet"), "toxic", SAMPLE_PER_CLASS))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("row.doc_id", is_held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")
