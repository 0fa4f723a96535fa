"""Exact order statistics per group without sorting a whole group in one task.

``values_at_ranks`` finds, for each group, the values at given 1-based ranks
of the ascending order.  It narrows a value range per (group, target) with
distributed histograms: every round counts the candidate values per bin with a
partial aggregation, keeps the one bin that holds the wanted rank, and counts
what lies below it.  Once a target's candidates are few (or all equal), they
are ranked exactly.  A group that holds a third of all rows is thus processed
by every task, never gathered into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxpop.session import checkpoint_root

BINS = 1024
FINAL_ROWS = 50_000
MAX_ROUNDS = 16


def _join_groups(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Inner join on the group columns, NULL matching NULL; keeps the left's group columns."""
    renamed = right.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                           *[c for c in right.columns if c not in groups])
    cond = reduce(lambda acc, i: acc & F.col(groups[i]).eqNullSafe(F.col(f"_g{i}")),
                  range(len(groups)), F.lit(True))
    return left.join(renamed, cond).drop(*[f"_g{i}" for i in range(len(groups))])


def values_at_ranks(values: DataFrame, groups: list[str], value: str, targets: DataFrame,
                    bins: int = BINS) -> DataFrame:
    """Value at ``rank`` for every (groups..., target, rank) row of ``targets``.

    ``values`` holds the groups and a non-NULL numeric ``value`` column.  The
    result has the groups, ``target`` and ``value``.
    """
    # Every pass reads the values: materialise them once in the shared folder.
    checkpoint_root(values.sparkSession)
    vals = values.select(*groups, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    vals = vals.checkpoint()
    bounds = vals.groupBy(*groups).agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                       F.count(F.lit(1)).alias("n"))
    state = (_join_groups(targets, bounds, groups)
             .select(*groups, "target", "rank", "lo", "hi",
                     F.lit(0).cast("long").alias("below"), F.col("n").alias("candidates")))
    state = state.checkpoint()
    if _open(state).limit(1).count() > 0:
        for _ in range(MAX_ROUNDS):
            if _open(state).limit(1).count() == 0:
                break
            state = _narrow(vals, groups, state, bins).checkpoint()
    return _finish(vals, groups, state)


def _open(state: DataFrame, final_rows: int = FINAL_ROWS) -> DataFrame:
    return state.where((F.col("candidates") > final_rows) & (F.col("lo") < F.col("hi")))


def _candidates(vals: DataFrame, groups: list[str], state: DataFrame) -> DataFrame:
    # The state is one row per (group, target); adaptive execution broadcasts it
    # when small and splits a hot group's side of the join when it is not.
    joined = _join_groups(vals, state, groups)
    return joined.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))


def _narrow(vals: DataFrame, groups: list[str], state: DataFrame, bins: int) -> DataFrame:
    keys = [*groups, "target"]
    active = _open(state)
    done = state.where(~((F.col("candidates") > FINAL_ROWS) & (F.col("lo") < F.col("hi"))))
    cand = _candidates(vals, groups, active)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
    hist = (cand.groupBy(*keys, "rank", "below", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("v").alias("bin_lo"), F.max("v").alias("bin_hi")))
    w = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("upto", F.col("below") + F.sum("cnt").over(w))
    chosen = (cum.where((F.col("upto") - F.col("cnt") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
              .select(*keys, "rank", F.col("bin_lo").alias("lo"), F.col("bin_hi").alias("hi"),
                      (F.col("upto") - F.col("cnt")).alias("below"), F.col("cnt").alias("candidates")))
    return done.unionByName(chosen)


def _finish(vals: DataFrame, groups: list[str], state: DataFrame) -> DataFrame:
    keys = [*groups, "target"]
    settled = state.where(F.col("lo") == F.col("hi")).select(*keys, F.col("lo").alias("value"))
    pending = state.where(F.col("lo") < F.col("hi"))
    cand = _candidates(vals, groups, pending)
    w = Window.partitionBy(*keys).orderBy("v")
    ranked = (cand.withColumn("pos", F.col("below") + F.row_number().over(w))
              .where(F.col("pos") == F.col("rank"))
              .select(*keys, F.col("v").alias("value")))
    return settled.unionByName(ranked)
