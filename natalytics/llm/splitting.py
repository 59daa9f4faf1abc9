"""Recursively split the oversized blocks of a similarity join without losing any candidate pair."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalytics.operators.rows import union_all
from natalytics.operators.skew import salted_join
from natalytics.operators.staging import stage, stage_with_metrics


def split_oversized_blocks(
    members: DataFrame,
    max_block_size: int,
    split_fn: Callable[[DataFrame, Column], DataFrame],
    plan: Column,
) -> DataFrame:
    """Repeatedly apply ``split_fn`` to every ``block`` that has more than ``max_block_size`` rows.

    ``plan`` is an aggregate over a block's rows, and is null if the block cannot be split. ``split_fn`` takes the rows
    of the oversized blocks and their plan, and returns rows with the schema of ``members`` in new blocks. Sizes use
    partial aggregation, so no task ever collects an oversized block. ``members`` should be cheap to recompute.
    """
    final_blocks = []
    while True:
        sizes = members.groupBy("block").agg(
            F.count("*").alias("size"), plan.alias("plan")
        )
        oversized = sizes.where(
            (F.col("size") > max_block_size) & F.col("plan").isNotNull()
        ).drop("size")
        oversized, metrics = stage_with_metrics(
            oversized, "crowded-blocks", blocks=F.count("*")
        )
        if not metrics["blocks"]:
            return union_all(*final_blocks, members)
        with_plan = stage(
            salted_join(members, oversized, "block", "left", census=members),
            "block-members",
        )
        final_blocks.append(with_plan.where(F.col("plan").isNull()).drop("plan"))
        members = split_fn(with_plan.where(F.col("plan").isNotNull()), F.col("plan"))
