"""Connected components of a link table, by alternating star contractions.

Each round re-links every node to the smallest node around it, first over all
its links (large star), then over those to smaller nodes (small star), until
every node hangs on the smallest one of its component.  A long chain shrinks
to a star in a logarithmic number of rounds, and no component is ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links; the component is its smallest node.

    Links may repeat, run either way or join a node to itself; a null end is
    ignored.  Each round's links are written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
        large = (both.join(lowest, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node")
        stars = (small.select("node", F.col("low").alias("to"))
                 .union(small.where("to > low").select("to", "low"))
                 .distinct().checkpoint())
        before, state = state, tuple(stars.agg(
            F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())
        if state == before:
            break
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).union(roots)
