"""A linear-chain conditional random field with two labels.

An item's score is the log-odds that its features give label 1; a 2 x 2 matrix
of transition weights ties neighbours together.  Many sequences are laid end to
end and treated as one chain that forgets its past at every start, so that
forward-backward runs in numpy over blocks of the chain whatever the lengths.
"""

from __future__ import annotations

#: Chain steps between the points at which the past is carried over.
STEPS = 64


def _potentials(scores, starts, transitions):
    """m[a][b]: weight of going from label a to label b at each item; a start has no past."""
    import numpy as np

    one = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    here = (1 - one, one)
    m = [[here[b] * np.exp(transitions[a][b]) for b in (0, 1)] for a in (0, 1)]
    for b in (0, 1):
        for a in (0, 1):
            m[a][b][starts] = here[b][starts]
    return m


def _carried(m, size: int):
    """Share of label 1 after each item, given everything up to it."""
    import numpy as np

    blocks = -(-size // STEPS)
    full = np.empty((2, 2, STEPS, blocks))
    for a in (0, 1):
        for b in (0, 1):
            padded = np.full(blocks * STEPS, 1.0 if a == b else 0.0)
            padded[:size] = m[a][b]
            full[a, b] = padded.reshape(blocks, STEPS).T
    # the product of each block's matrices says what the block does to any past
    p00, p01, p10, p11 = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for t in range(STEPS):
        (a00, a01), (a10, a11) = full[:, :, t]
        p00, p01, p10, p11 = p00 * a00 + p01 * a10, p00 * a01 + p01 * a11, p10 * a00 + p11 * a10, p10 * a01 + p11 * a11
        total = p00 + p01 + p10 + p11
        p00, p01, p10, p11 = p00 / total, p01 / total, p10 / total, p11 / total
    enter, share = np.empty(blocks), 0.5
    for i, (q00, q01, q10, q11) in enumerate(zip(p00.tolist(), p01.tolist(), p10.tolist(), p11.tolist())):
        enter[i] = share
        one, zero = (1 - share) * q01 + share * q11, (1 - share) * q00 + share * q10
        share = one / (one + zero)
    out = np.empty((STEPS, blocks))
    for t in range(STEPS):
        (a00, a01), (a10, a11) = full[:, :, t]
        one, zero = (1 - enter) * a01 + enter * a11, (1 - enter) * a00 + enter * a10
        enter = out[t] = one / (one + zero)
    return out.T.reshape(-1)[:size]


def marginals(scores, starts, transitions):
    """Probability of label 1 for each item, and expected counts of the four transitions.

    ``scores`` are the items' log-odds, ``starts`` the positions of each
    sequence's first item (position 0 among them).
    """
    import numpy as np

    size = len(scores)
    if not size:
        return np.zeros(0), np.zeros((2, 2))
    m = _potentials(scores, starts, transitions)
    before = _carried(m, size)
    # backwards, item t hears from item t+1 through the transposed weights
    turned = [[np.concatenate([m[b][a][:0:-1], [1.0]]) for b in (0, 1)] for a in (0, 1)]
    after = np.full(size, 0.5)
    if size > 1:
        after[:-1] = _carried([[turned[a][b][:-1] for b in (0, 1)] for a in (0, 1)], size - 1)[::-1]
    ones, zeros = before * after, (1 - before) * (1 - after)
    inside = np.ones(size, bool)
    inside[starts] = False
    inside = np.flatnonzero(inside)
    past, future = before[inside - 1], after[inside]
    joint = np.array([[(past if a else 1 - past) * m[a][b][inside] * (future if b else 1 - future) for b in (0, 1)] for a in (0, 1)])
    joint /= joint.sum((0, 1)) if len(inside) else 1
    return ones / (ones + zeros), joint.sum(2)


def best_labels(scores: list[float], transitions) -> list[int]:
    """The most probable label sequence of one chain (Viterbi)."""
    (t00, t01), (t10, t11) = transitions
    back, zero, one = [], 0.0, 0.0
    for i, score in enumerate(scores):
        if i:
            from_zero = (zero + t00 >= one + t10, zero + t01 >= one + t11)
            back.append(from_zero)
            zero, one = (zero + t00 if from_zero[0] else one + t10), (zero + t01 if from_zero[1] else one + t11)
        one += score
    if not scores:
        return []
    label = int(one > zero)
    labels = [label]
    for from_zero in reversed(back):
        label = 0 if from_zero[label] else 1
        labels.append(label)
    return labels[::-1]


def fit(value_of, gradient_of, labels, starts, size: int, *, rounds: int = 80, rate: float = 0.3, ridge: float = 0.1):
    """Feature weights and transitions that maximise the likelihood of labelled sequences.

    ``value_of(weights)`` gives the items' scores and ``gradient_of(residual)``
    sums the residuals of the items into their features' weights.
    """
    import numpy as np

    labels = np.asarray(labels, float)
    inside = np.ones(len(labels), bool)
    inside[starts] = False
    inside = np.flatnonzero(inside)
    seen = np.array([[np.sum((labels[inside - 1] == a) & (labels[inside] == b)) for b in (0, 1)] for a in (0, 1)], float)
    parameters = np.zeros(size + 4)
    mean, square = np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, rounds + 1):
        transitions = parameters[size:].reshape(2, 2)
        share, expected = marginals(value_of(parameters[:size]), starts, transitions)
        slope = np.concatenate([gradient_of(labels - share), (seen - expected).ravel()]) - ridge * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        parameters += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return parameters[:size], parameters[size:].reshape(2, 2)
