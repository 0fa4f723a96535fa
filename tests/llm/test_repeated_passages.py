"""Repeated word windows against a count of all windows."""

import random
import re
from collections import Counter

from voxpop.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, width):
    words = [WORD.findall(t or "") for t in texts]
    windows = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if windows[tuple(w[i:i + width])] > 1:
                gone.update(range(i, i + width))
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return words, kept


def check(table, texts, width, **groups):
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    got = remove_repeated_passages(table(rows, "doc_id long, text string, bucket string, n_words int"), window_words=width).collect()
    words, kept = expected(texts, width)
    assert len(got) == len(texts)
    for r in got:
        i = r.row.doc_id
        assert (r.n_words, r.n_removed) == (len(words[i]), len(words[i]) - len(kept[i]))
        assert WORD.findall(r.row.text) == kept[i]
        assert r.row.bucket == "a" and r.row.n_words == 1
        if len(kept[i]) == len(words[i]):
            assert r.row.text == (texts[i] or "")


def test_windows_match_a_count_of_all_windows(table, monkeypatch):
    rng = random.Random(2)
    few = ["a", "b", "ab", "é", "the\x85x", "x" * 100]
    texts = [None, "", "  \n", "one two", *("".join(rng.choice(few) + rng.choice(" \n\t") for _ in range(rng.randint(1, 60))) for _ in range(60))]
    texts += texts[5:9]
    monkeypatch.setattr("voxpop.llm.exchange.GROUP_BYTES", 700)
    check(table, texts, 7)


def test_passages_shared_across_offsets(table, monkeypatch):
    rng = random.Random(4)
    fresh = iter(range(10**6))
    passages = [" ".join(f"p{next(fresh)}" for _ in range(n)) for n in (34, 35, 36, 80)]
    texts = []
    for _ in range(40):
        parts = [" ".join(f"w{next(fresh)}" for _ in range(rng.randint(0, 60))) for _ in range(3)]
        texts.append(f"{parts[0]} {rng.choice(passages)}\n{parts[1]} {rng.choice(passages)} {parts[2]}")
    monkeypatch.setattr("voxpop.llm.exchange.GROUP_BYTES", 2_000)
    check(table, texts, 35)


def test_empty_table(table):
    assert remove_repeated_passages(table([], "doc_id long, text string")).collect() == []
