"""Running totals that do not funnel a hot group through one task.

A running sum over a group ordered by some columns is split in two levels:
rows are cut into chunks (for example one day of fetches), each chunk is
summed and the chunk totals are prefix-summed per group (few rows), then every
chunk computes its own running sum in parallel and adds its offset.  A video
with a third of all pages is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, groups: list[str], order: list[str], value: str, out: str,
                chunk: Column) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows up to this one in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a group.
    """
    with_chunk = df.withColumn("_chunk", chunk)
    totals = with_chunk.groupBy(*groups, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, "_chunk"]
    offsets = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                            F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = with_chunk.join(offsets, cond).drop(*[f"_k{i}" for i in range(len(keys))])
    return (joined.withColumn(out, (F.col("_offset") + F.sum(value).over(within)).cast("long"))
            .drop("_chunk", "_offset"))
