"""Topics of entities against a plain label propagation, whatever the row order."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from voxpop.operators.topics import entity_topics
from voxpop.plans.tables import scored_comments


def plain_topics(comments):
    """``comments``: for each comment the set of its (name, type) entities."""
    n = Counter(e for c in comments for e in c)
    both = Counter(frozenset(p) for c in comments for p in combinations(c, 2))
    links = {}
    for e in n:
        near = sorted((-w / (n[e] + n[o] - w), o, w) for pair, w in both.items() if e in pair for o in pair - {e})[:3]
        for _, other, w in near:
            links.setdefault(e, {})[other] = links.setdefault(other, {})[e] = w
    labels = {e: e for e in n}
    for _ in range(20):
        after = {}
        for e in n:
            votes = Counter({labels[e]: max(links.get(e, {}).values(), default=0)})
            for other, w in links.get(e, {}).items():
                votes[labels[other]] += w
            after[e] = min(votes, key=lambda label: (-votes[label], label))
        if after == labels:
            break
        labels = after
    first = {label: min((-n[e], e) for e in n if labels[e] == label)[1] for label in labels.values()}
    return {(*e, n[e], *first[labels[e]]) for e in n}


def test_topics_of_stored_comments(spark, medium, scratch):
    scored_comments(spark, medium, entities=True).select("id", "entities").write.parquet(f"{scratch}/comments")
    comments = spark.read.parquet(f"{scratch}/comments")
    want = plain_topics([{(e.name, e.type) for e in r.entities or []} for r in comments.collect()])
    assert len({w[3:] for w in want}) < len(want)
    assert {tuple(r) for r in entity_topics(comments).collect()} == want
    assert {tuple(r) for r in entity_topics(comments.repartition(5).orderBy(F.rand(1))).collect()} == want
