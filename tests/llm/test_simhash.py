"""SimHash groups against fingerprints and links computed one by one."""

import random
from collections import Counter

import numpy as np
import xxhash

from voxpop.llm import simhash


def expected_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(prints, max_bits):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def test_groups_match_pairwise_comparison(table):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(25)]
    texts = [None, "", " \t\n", "A", "a", "a b c", "É é\x85x", *base]
    for text in base:
        for _ in range(3):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper())
    rows = [(i * 3 - 20, t, "x") for i, t in enumerate(texts)]
    got = simhash.near_duplicate_groups(table(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: expected_print(t) for i, t, _ in rows}
    groups = expected_groups(prints, 4)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", groups[i]) for i in prints}
    assert max(Counter(groups.values()).values()) > 3


def test_a_dense_list_is_indexed_again_without_losing_links(table):
    rng = random.Random(1)
    prints = {}
    value = rng.getrandbits(64)
    for node in range(400):  # a walk of small steps inside four bytes: one long, dense list
        value ^= 1 << rng.randrange(32) ^ 0
        prints.setdefault(value, node)
    nodes = {node: p for p, node in prints.items()}
    rows = [(n, p - (1 << 64) if p >> 63 else p) for n, p in nodes.items()]
    links = simhash.near_links(table(rows, "node long, print long"), 4, run_limit=20).collect()
    assert all((nodes[r.a] ^ nodes[r.b]).bit_count() <= 4 for r in links)
    group = {n: n for n in nodes}
    for _ in nodes:
        for r in links:
            group[r.a] = group[r.b] = min(group[r.a], group[r.b])
    assert group == expected_groups(nodes, 4)


def test_empty_table(table):
    assert simhash.near_duplicate_groups(table([], "doc_id long, text string")).collect() == []


def test_linked_gives_one_link_for_each_member():
    prints = np.array([0, 1, 3, 1 << 40, 0xFF << 50], np.uint64)
    assert sorted(simhash.linked(prints, np.arange(5), 2)) == [(0, 1), (0, 2), (0, 3)]
