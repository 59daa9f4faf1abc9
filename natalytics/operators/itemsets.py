"""Frequent itemset mining, with sums over the baskets that contain each itemset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.operators.rows import union_all
from natalytics.operators.staging import stage


def find_frequent_itemsets(
    baskets: DataFrame, items_col: str, sum_cols: Sequence[str], min_support: float
) -> DataFrame:
    """Return every non-empty ``itemset`` with support of at least ``min_support``, and its sums of ``sum_cols``.

    ``items_col`` must be a sorted array without duplicates, and the first of ``sum_cols`` is the basket weight.
    Each iteration extends only frequent itemsets by one item (Apriori; Agrawal and Srikant, 1994), which avoids
    enumerating every subset of a basket. FP-growth would find the same itemsets, but cannot sum extra columns.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    prefixes = baskets.select(
        F.slice(items_col, 1, 0).alias("itemset"),
        F.col(items_col).alias("_rest"),
        *sum_cols,
    )
    levels = []
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("_rest").alias("_place", "_item")
        ).select(
            F.array_append("itemset", F.col("_item")).alias("itemset"),
            F.slice("_rest", F.col("_place") + 2, F.size("_rest")).alias("_rest"),
            *sum_cols,
        )
        frequent = stage(
            candidates.groupBy("itemset")
            .agg(*sums)
            .where(F.col(sum_cols[0]) >= min_support),
            "itemsets",
        )
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent.count() <= len(levels):
            return union_all(*levels)
        prefixes = candidates.join(frequent, "itemset", "left_semi")
