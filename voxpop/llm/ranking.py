"""Exact ranks in tables of any size, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxpop.session import new_work_dir

#: Low bits of a row's place that count the rows of its partition.
ROW_BITS = 33


def ranked(rows: DataFrame, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows with ``rank`` (from 0) within their group and ``size``, the rows of the group.

    The groups' columns must not be null.  Rows are dealt into ranges of group
    and order, sorted there and stored with their places; a row's rank is its
    place in the range, plus the rows of its group in earlier ranges.  Rows that
    the order cannot tell apart share no range by force, so a third of the table
    may be copies.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "ranked")
    keyed = rows.select(*rows.columns, F.monotonically_increasing_id().alias("_read_at"))
    keys = [*(F.col(g) for g in groups), *order, F.col("_read_at")]
    (keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_read_at")
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", ROW_BITS))
    parts = stored.groupBy(*groups, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    window = Window.partitionBy(*groups)
    before = F.coalesce(F.sum("_rows").over(window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(*groups, "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(window).alias("size"))
    return (stored.join(starts, [*groups, "_range"])
            .select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "size"))
