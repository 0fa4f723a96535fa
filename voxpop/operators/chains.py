"""Page chains: link every stored page to the first page of its crawl.

Page B follows page A when both belong to one video and B's page_token is
A's next_page_token; among several such A (retried fetches) the smallest
page_id wins.  Roots are pages fetched without a token.  Chains of any length
are resolved by pointer jumping: each round every unresolved page jumps to its
pointer's pointer, so a chain of length L needs about log2(L) rounds of one
join each, and no chain is ever walked inside a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxpop.session import checkpoint_root

UNRESOLVED, ROOTED, BROKEN = 0, 1, 2


def page_chain_walk(pages: DataFrame) -> DataFrame:
    """page_id, video_id, root_page_id and depth; NULL where a chain has no stored root."""
    checkpoint_root(pages.sparkSession)  # lineage is cut in the shared folder every round
    p = pages.select("page_id", "video_id", "page_token", "next_page_token")
    successors = p.where(F.col("next_page_token").isNotNull()).select(
        F.col("video_id").alias("_v"), F.col("next_page_token").alias("_tok"), F.col("page_id").alias("_pred"))
    preds = (p.where(F.col("page_token").isNotNull())
             .join(successors, (F.col("video_id") == F.col("_v")) & (F.col("page_token") == F.col("_tok")))
             .groupBy("page_id").agg(F.min("_pred").alias("pred")))
    is_root = F.col("page_token").isNull()
    state = p.join(preds, "page_id", "left").select(
        "page_id", "video_id",
        F.when(is_root, F.col("page_id")).otherwise(F.col("pred")).alias("ptr"),
        F.when(is_root, 0).otherwise(1).alias("dist"),
        F.when(is_root, ROOTED).when(F.col("pred").isNull(), BROKEN).otherwise(UNRESOLVED).alias("status"),
    ).checkpoint()

    rounds = math.ceil(math.log2(max(state.count(), 1) + 1)) + 2
    for _ in range(rounds):
        if state.where(F.col("status") == UNRESOLVED).limit(1).count() == 0:
            break
        target = state.select(F.col("page_id").alias("_t"), F.col("ptr").alias("_tptr"),
                              F.col("dist").alias("_tdist"), F.col("status").alias("_tstatus"))
        moving = state.where(F.col("status") == UNRESOLVED).join(target, F.col("ptr") == F.col("_t"), "left")
        moved = moving.select(
            "page_id", "video_id", F.col("_tptr").alias("ptr"),
            (F.col("dist") + F.col("_tdist")).alias("dist"),
            F.coalesce(F.col("_tstatus"), F.lit(BROKEN)).alias("status"))
        state = state.where(F.col("status") != UNRESOLVED).unionByName(moved).checkpoint()

    rooted = F.col("status") == ROOTED
    return state.select("page_id", "video_id",
                        F.when(rooted, F.col("ptr")).cast("long").alias("root_page_id"),
                        F.when(rooted, F.col("dist")).cast("int").alias("depth"))
