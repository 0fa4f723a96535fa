"""Keep documents that are mostly content, by labelling their lines.

A linear-chain conditional random field marks each line as content or
boilerplate from how it is written (capitals, symbols, repetition, word
lengths); neighbouring lines influence each other, and Viterbi decoding finds
the best labelling of the whole document.  The share of words in content lines
decides whether the document stays.  Plain rules on length and repetition come
first.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxpop.llm import crf
from voxpop.llm.labelled import training_sample
from voxpop.llm.rows import annotate

#: Labelled documents of each class that the field learns from at most.
SAMPLE_PER_CLASS = 1_500
#: Share of words that must lie in content lines.
CONTENT_SHARE = 0.5
LEAST_WORDS = 50
#: Largest share, in percent, of words inside repeated three-word windows.
REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\v\f\r "
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def line_features(line: str, words: list[str], again: bool) -> list[float]:
    """How a line is written; ``again`` says that the document has the line more than once."""
    size = max(len(line), 1)
    letters = sum(map(len, words)) or 1
    capitals = sum(w.isupper() for w in words) / max(len(words), 1)
    return [1.0, capitals, 5 * sum(map(line.count, SYMBOLS)) / size, 5 * line.count("!") / size,
            1 - len(set(words)) / max(len(words), 1), float(again), letters / max(len(words), 1) / 10,
            math.log1p(len(words)) / 5, float(line.rstrip(SPACES)[-1:] in ".?!:;\"')"), 5 * sum(map(line.count, "0123456789")) / size]


def document_lines(text: str) -> list[tuple[str, list[str], bool]]:
    """The lines that hold a word, with their words and whether they repeat."""
    lines = [(line, WORD.findall(line)) for line in text.split("\n")]
    lines = [x for x in lines if x[1]]
    seen: dict[str, int] = {}
    for line, _ in lines:
        seen[line] = seen.get(line, 0) + 1
    return [(line, words, seen[line] > 1) for line, words in lines]


def fit_line_model(sample: list[tuple[str, int]]):
    """Weights and transitions of the field, label 1 being boilerplate.

    Lines of good documents teach content.  Lines of bad documents start out as
    boilerplate; those that a first fit finds to read like content are relabelled.
    """
    import numpy as np

    features, labels, starts = [], [], []
    for text, good in sample:
        lines = document_lines(text)
        if lines:
            starts.append(len(features))
            features += [line_features(*x) for x in lines]
            labels += [0 if good else 1] * len(lines)
    if not features:
        return np.zeros(len(line_features("", [], False))), np.zeros((2, 2))
    x, labels, starts = np.array(features), np.array(labels), np.array(starts)
    bad = labels == 1
    for _ in range(3):
        weights, transitions = crf.fit(lambda w: x @ w, lambda r: x.T @ r, labels, starts, x.shape[1], rounds=200)
        shares, _ = crf.marginals(x @ weights, starts, transitions)
        labels = np.where(bad & (shares >= 0.5), 1, 0)
    return weights, transitions


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    first: dict[tuple[str, ...], int] = {}
    repeated = set()
    for at, window in enumerate(zip(words, words[1:], words[2:])):
        before = first.setdefault(window, at)
        if before != at:
            repeated.update((before, at))
    covered, end = 0, 0
    for at in sorted(repeated):
        covered += at + 3 - max(at, end)
        end = at + 3
    return covered


def judge_lines(docs: DataFrame, model, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure each text and label its lines.

    Returns a struct ``row`` with the document's columns (or those in ``keep``),
    the base measures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``, ``boilerplate_lines`` (numbers of ``\\n``-separated
    lines, from 0), ``content_share`` (of words; 0 without words), ``base_failed``
    and ``kept``.  A null text has no words and fails.
    """
    def start():
        weights, transitions = [float(w) for w in model[0]], [[float(t) for t in row] for row in model[1]]

        def judge(texts):
            answers = []
            for text in texts:
                text = text.as_py() or ""
                lines, numbers, seen, duplicates = [], [], {}, 0
                every: list[str] = []
                for number, line in enumerate(text.split("\n")):
                    words = WORD.findall(line)
                    if words:
                        duplicates += line in seen
                        seen[line] = seen.get(line, 0) + 1
                        lines.append((line, words))
                        numbers.append(number)
                        every += words
                scores = [sum(map(float.__mul__, weights, line_features(line, words, seen[line] > 1))) for line, words in lines]
                labels = crf.best_labels(scores, transitions)
                content = sum(len(words) for (_, words), label in zip(lines, labels) if not label) / max(len(every), 1)
                repeats = repeated_words(every)
                failed = len(every) < LEAST_WORDS or 100 * repeats > REPEATED_PERCENT * len(every)
                answers.append((
                    len(every), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), duplicates, repeats,
                    [n for n, label in zip(numbers, labels) if label], content, failed, not failed and content >= CONTENT_SHARE))
            return list(zip(*answers))

        return judge

    return annotate(docs, text_col, """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
        boilerplate_lines array<int>, content_share double, base_failed boolean, kept boolean""", start, keep)


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Base measures and the verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_line_model(training_sample(docs, spark.read.parquet(f"{root}/labels.parquet"), "quality", SAMPLE_PER_CLASS))
    judged = judge_lines(docs, model, keep=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", F.round("content_share", 6).alias("content_share"))
