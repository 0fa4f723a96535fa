"""Removal of earlier documents' text against a table of all 50-byte strings."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from voxpop.llm import exchange, suffix_array


def expected(rows, width):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            s = data[i:i + width]
            first[s] = min(first.get(s, doc), doc)
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - width + 1):
            if first[data[i:i + width]] < doc:
                gone[i:i + width] = True
        spans = int(np.sum(gone[:-1] & ~np.concatenate([[False], gone[:-2]]))) if len(data) else 0
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), len(data), int(gone.sum()), spans)
    return out


def check(table, rows, width=50):
    got = suffix_array.remove_earlier_text(table([(*r, 5) for r in rows], "doc_id long, text string, bucket int"), window_bytes=width).collect()
    want = expected(rows, width)
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == want[r.row.doc_id], r.row.doc_id
        assert r.row.bucket == 5
    assert any(w[2] for w in want.values())


def passages(rng, few):
    """Made-up documents that share passages of many lengths."""
    letters = "abcdé \n" if few else "abcdefghijklmnopqrstuvwxyzäöü😀 \n"
    shared = ["".join(rng.choices(letters, k=rng.randint(30, 120))) for _ in range(12)]
    texts = [None, "", "short", "!" * 300, "!" * 49, "!" * 50, "ab" * 100]
    for _ in range(90):
        parts = []
        for _ in range(rng.randint(1, 5)):
            piece = rng.choice(shared)
            parts += ["".join(rng.choices(letters, k=rng.randint(0, 60))), piece[rng.randint(0, 20):len(piece) - rng.randint(0, 20)]]
        texts.append("".join(parts))
    texts += texts[10:16]
    rng.shuffle(texts)
    return [(3 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,few,group", [(1, False, 1500), (2, True, 3000), (3, False, 10**6)])
def test_matches_a_table_of_all_strings(table, monkeypatch, seed, few, group):
    monkeypatch.setattr(suffix_array, "GROUP_BYTES", group)
    monkeypatch.setattr(suffix_array, "SLICE_BYTES", 700)
    check(table, passages(random.Random(seed), few))


def test_surroundings_whose_hashes_share_their_upper_bits_are_told_apart(table):
    # Made-up letters, found by search: the 36 upper bits of both texts' hashes are equal, the texts are not.
    start = "ervyuusyxxffjvaehpzlul  obsxrocofki yxliubbmaskruevrzj wnbs cufpux  cj t"
    check(table, [(1, start + "JGdr"), (2, start + "DoMk")])
    hashes = []
    for end in ("JGdr", "DoMk"):
        group = suffix_array.GroupSuffixes(pa.table({"id": [1], "text": [start + end]}), 50)
        places, _, around = group.anchors()
        hashes.append(int(around[places == 26][0]))
    assert hashes[0] != hashes[1] and hashes[0] >> 28 == hashes[1] >> 28


def test_documents_without_ids_fill_several_groups_and_do_not_take_from_each_other(table, monkeypatch):
    monkeypatch.setattr(suffix_array, "GROUP_BYTES", 1500)
    rows = passages(random.Random(6), False)
    named, unnamed = rows[:40], [t for _, t in rows[40:]]
    docs = table([*named, *((None, t) for t in unnamed)], "doc_id long, text string")
    grouped, _ = exchange.grouped_documents(docs, "doc_id", "text", group_bytes=1500, by_id=True)
    assert grouped.where("id is null").select("bucket").distinct().count() > 3
    got = Counter((r.row.doc_id, bytes(r.kept), r.n_removed) for r in suffix_array.remove_earlier_text(docs).collect())
    want = [(i, w[0], w[2]) for i, w in expected(named, 50).items()]
    for text in unnamed:
        kept, _, removed, _ = expected([*named, (10**6, text)], 50)[10**6]
        want.append((None, kept, removed))
    assert got == Counter(want)


def test_multikey_order_sorts_by_all_keys():
    rng = np.random.default_rng(0)
    keys = [rng.integers(0, 5, 500) for _ in range(3)]
    order, run = suffix_array.multikey_order(keys)
    assert list(order) == list(np.lexsort(keys[::-1]))
    assert run.max() + 1 == len({tuple(r) for r in np.stack(keys, 1)})


def test_empty_table_and_missing_ids(table):
    assert suffix_array.remove_earlier_text(table([], "doc_id long, text string")).collect() == []
    text = "the same made-up sentence, long enough to hold a few fifty-byte strings"
    got = suffix_array.remove_earlier_text(table([(None, text), (9, text)], "doc_id long, text string")).collect()
    assert {(r.row.doc_id, r.n_removed) for r in got} == {(None, len(text)), (9, 0)}
