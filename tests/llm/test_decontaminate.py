"""Benchmark passages against a search for every window."""

import random
import re

import pytest

from voxpop.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    sequence, hit, found = words(text), set(), set()
    for item, passage in items:
        pattern = words(passage)
        width = min(10, len(pattern))
        for i in range(len(pattern) - width + 1 if width else 0):
            for j in range(len(sequence) - width + 1):
                if sequence[j:j + width] == pattern[i:i + width]:
                    hit.update(range(j, j + width))
                    found.add(item)
    return len(sequence), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("pass_bytes", [10**6, 300])
def test_hits_match_a_search_for_every_window(table, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    rng = random.Random(6)
    few = ["The", "of", "É", "x1", "été", "and,", "go!", "it's"]
    items = [(i, " ".join(rng.choices(few, k=rng.choice([0, 3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(3, items[3][1]), (None, "a word without item id here is ten words long ok"), (99, None), (100, "?!")]
    texts = [None, "", "...", items[-3 - 1][1], *(" ".join(rng.choices(few, k=rng.randint(0, 80))) for _ in range(60))]
    for _, passage in items[:12]:
        texts.append(f"before {passage.upper()} after")
    docs = table([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = decontaminate.find_benchmark_passages(docs, table(items, "item_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        hits = sum(s["after"] - s["first"] for s in r.hit_spans)
        assert (r.n_words, hits, r.item_ids) == expected(texts[r.row.doc_id], items)
        assert r.row.n_words == 7 and r.row.text == texts[r.row.doc_id]


def test_empty_tables(table):
    docs, items = table([(1, "a b")], "doc_id long, text string"), table([], "item_id long, text string")
    assert [r.hit_spans for r in decontaminate.find_benchmark_passages(docs, items).collect()] == [[]]
    assert decontaminate.find_benchmark_passages(docs.where("false"), items).collect() == []
