"""Who shapes the discussion: commenters answered by many who are themselves much answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.session import new_work_dir

ROUNDS, PASSED_ON = 30, 0.85


def given_answers(replies: DataFrame, comments: DataFrame) -> DataFrame:
    """(author, answered, answers): how often an author answered another one's comments; answers to oneself are left out."""
    parents = comments.where("author is not null").select(F.col("id").alias("parent_id"), F.col("author").alias("answered"))
    return (replies.select("parent_id", "author").join(parents, "parent_id").where("author <> answered")
            .groupBy("author", "answered").agg(F.count("*").alias("answers")))


def _base_shares(authors: int, silent: dict[int, float], rounds: int) -> list[float]:
    """What every author gets in each round before answers count, the start first.

    ``silent[k]`` is what reaches the authors who answered nobody when one unit
    for every author has been passed on ``k`` times.
    """
    shares = [1 / authors]
    for done in range(rounds):
        kept_back = sum(shares[done - k] * units for k, units in silent.items() if k <= done)
        shares.append((1 - PASSED_ON + PASSED_ON * kept_back) / authors)
    return shares


def commenter_influence(answers: DataFrame, *, rounds: int = ROUNDS) -> DataFrame:
    """Every author of ``given_answers`` with the answers they got, from how many others, and their influence.

    All authors start with an equal share of influence.  In each round an author
    passes ``PASSED_ON`` of theirs to those they answered, in proportion to the
    answers; authors who answered nobody spread it over everyone, as does the
    rest.  Influence sums to 1.

    What everyone gets alike is the same number for all, so only the way of one
    unit from every author is followed, which needs no total between rounds.
    Each round is a stored table.  It holds only authors whom a chain of that
    many answers reaches, so rounds end early where chains do.
    """
    spark, path = answers.sparkSession, new_work_dir(answers.sparkSession, "influence")
    answers.write.parquet(f"{path}/answers")
    stored = spark.read.parquet(f"{path}/answers")
    given = stored.groupBy("author").agg(F.sum("answers").alias("given"))
    stored.join(given, "author").select("author", "answered", (PASSED_ON * F.col("answers") / F.col("given")).alias("part")).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    got = stored.groupBy(F.col("answered").alias("author")).agg(F.sum("answers").alias("answers"), F.count("*").alias("answered_by"))
    none = F.lit(0).cast("bigint")
    got.join(given, "author", "full").select(
        "author", F.coalesce("answers", none).alias("answers"), F.coalesce("answered_by", none).alias("answered_by"),
        F.col("given").isNull().alias("silent")).write.parquet(f"{path}/authors")
    authors = spark.read.parquet(f"{path}/authors")
    authors.select("author", "silent", F.lit(1.0).alias("units")).write.parquet(f"{path}/units/passed=0")
    schema = "author string, silent boolean, units double"
    for passed in range(1, rounds + 1):
        before = spark.read.schema(schema).parquet(f"{path}/units/passed={passed - 1}").where("not silent")
        if before.isEmpty():
            break
        reached = parts.join(before, "author").groupBy(F.col("answered").alias("author")).agg(F.sum(F.col("part") * F.col("units")).alias("units"))
        reached.join(authors, "author").select("author", "silent", "units").write.parquet(f"{path}/units/passed={passed}")
    units = spark.read.schema(f"{schema}, passed int").parquet(f"{path}/units")
    silent = {r["passed"]: r["units"] for r in units.where("silent").groupBy("passed").agg(F.sum("units").alias("units")).collect()}
    shares = _base_shares(max(authors.count(), 1), silent, rounds)
    share = F.element_at(F.array(*map(F.lit, reversed(shares))), F.col("passed") + 1)
    influence = units.groupBy("author").agg(F.sum(F.col("units") * share).alias("influence"))
    return authors.join(influence, "author").select("author", "answers", "answered_by", "influence")
