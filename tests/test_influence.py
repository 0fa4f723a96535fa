"""Influence of commenters against plain rounds over every author."""

from collections import Counter

import pytest

from voxpop.operators.influence import commenter_influence, given_answers
from voxpop.plans.audience import commenter_influence as stored_influence, first_replies_of
from voxpop.plans.tables import first_deliveries


def plain_influence(answers, rounds=30):
    """``answers``: how often each (author, answered) pair occurred."""
    given = Counter()
    for (author, _), n in answers.items():
        given[author] += n
    names = {name for pair in answers for name in pair}
    value = dict.fromkeys(names, 1 / len(names)) if names else {}
    for _ in range(rounds):
        silent = sum(v for name, v in value.items() if not given[name])
        after = {name: 0.15 / len(names) + 0.85 * silent / len(names) for name in names}
        for (author, answered), n in answers.items():
            after[answered] += 0.85 * value[author] * n / given[author]
        value = after
    return {name: (sum(n for (_, b), n in answers.items() if b == name), sum(b == name for _, b in answers), value[name]) for name in names}


def compare(got, want):
    got = {r.author: (r.answers, r.answered_by, r.influence) for r in got.collect()}
    assert got.keys() == want.keys()
    for name, (answers, answered_by, influence) in want.items():
        assert got[name][:2] == (answers, answered_by) and got[name][2] == pytest.approx(influence, rel=1e-9)
    assert sum(v[2] for v in got.values()) == pytest.approx(1 if want else 0)


@pytest.mark.parametrize("answers", [
    {("a", "b"): 1},  # the chain ends at once
    {("a", "b"): 2, ("b", "a"): 1, ("c", "a"): 5, ("c", "d"): 1, ("A", "a"): 1},  # a circle, a silent author, names that differ in case
    {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1, ("d", "b"): 3, ("e", "f"): 1, ("f", "g"): 1},
    {}])
def test_made_up_answers(spark, answers):
    rows = spark.createDataFrame([(a, b, n) for (a, b), n in answers.items()], "author string, answered string, answers bigint")
    compare(commenter_influence(rows), plain_influence(answers))


def test_answers_to_oneself_and_to_unknown_comments_do_not_count(spark):
    comments = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "id string, author string")
    replies = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("3", "a"), ("9", "a"), (None, "a"), ("2", "B")],
                                    "parent_id string, author string")
    assert {tuple(r) for r in given_answers(replies, comments).collect()} == {("b", "a", 2), ("B", "b", 1)}


def test_stored_discussion(spark, medium):
    authors = {r.id: r.author for r in first_deliveries(spark, medium).select("id", "author").collect()}
    pairs = Counter((r.author, authors[r.parent_id]) for r in first_replies_of(spark, medium).collect()
                    if authors.get(r.parent_id) not in (None, r.author))
    assert pairs
    compare(stored_influence(spark, medium), plain_influence(pairs))
