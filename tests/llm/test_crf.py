"""The field's forward-backward and Viterbi against enumeration of all labelings."""

from itertools import product

import numpy as np

from voxpop.llm import crf


def weight(scores, labels, transitions):
    total = sum(s for s, y in zip(scores, labels) if y)
    return total + sum(transitions[a][b] for a, b in zip(labels, labels[1:]))


def enumerated(scores, transitions):
    labelings = list(product((0, 1), repeat=len(scores)))
    weights = np.exp([weight(scores, y, transitions) for y in labelings])
    return labelings, weights / weights.sum()


def test_marginals_match_enumeration_across_joined_sequences():
    rng = np.random.default_rng(7)
    transitions = np.array([[0.7, -0.4], [-1.1, 0.9]])
    parts = [rng.normal(0, 2, n) for n in (1, 5, 2, 9)]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    shares, counts = crf.marginals(np.concatenate(parts), starts, transitions)
    expected, pairs = [], np.zeros((2, 2))
    for part in parts:
        labelings, chances = enumerated(part, transitions)
        expected += list(np.array(labelings).T @ chances)
        for labels, chance in zip(labelings, chances):
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += chance
    assert np.allclose(shares, expected, atol=1e-6)
    assert np.allclose(counts, pairs, atol=1e-6)


def test_long_sequences_carry_over_blocks():
    scores = np.concatenate([[8.0], np.zeros(999)])
    sticky = np.array([[4.0, -4.0], [-4.0, 4.0]])
    shares, _ = crf.marginals(scores, np.array([0]), sticky)
    assert shares[0] > 0.99 and shares[200] > 0.9 and abs(shares[999] - 0.5) < 0.45


def test_best_labels_match_enumeration():
    rng = np.random.default_rng(3)
    for _ in range(50):
        transitions = rng.normal(0, 1, (2, 2))
        scores = list(rng.normal(0, 2, rng.integers(1, 8)))
        labelings, chances = enumerated(scores, transitions)
        assert tuple(crf.best_labels(scores, transitions)) == labelings[int(np.argmax(chances))]
    assert crf.best_labels([], [[0, 0], [0, 0]]) == []
