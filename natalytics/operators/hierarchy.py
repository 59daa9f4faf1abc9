"""Resolve parent-child hierarchies to their root nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.functions.columns import named
from natalytics.functions.labels import classify
from natalytics.operators.rows import union_all
from natalytics.operators.staging import stage


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root``, ``depth`` and ``state`` of each node.

    The state is 'complete' if the root has no parent, 'broken' if it references a missing parent, and
    'loop', with null root and depth, if the path leads into a cycle. Each iteration advances unresolved nodes to
    their ancestor's ancestor (pointer jumping), so paths of length n take about log2(n) shrinking iterations.
    """
    edges = nodes.select(*named({"node": node_col, "parent": parent_col}))
    parents = edges.select(*named({"found": "node", "grandparent": "parent"}))
    is_orphan = F.col("found").isNull()
    initial_cols = {
        "root": F.coalesce("found", "node"),
        "depth": F.when(is_orphan, 0).otherwise(1).cast("long"),
        "state": classify(
            {"broken": is_orphan, "complete": F.col("grandparent").isNull()}
        ),
    }
    children = edges.where(F.col("parent").isNotNull()).join(
        parents, F.col("parent") == F.col("found"), "left"
    )
    # While its state is null, a node's `root` is only the highest ancestor known so far.
    current = stage(children.select("node", *named(initial_cols)), "ancestors")

    is_unresolved = F.col("state").isNull()
    resolved_dfs: list[DataFrame] = []
    while True:
        unresolved_count, resolved_count = current.agg(
            F.count_if(is_unresolved), F.count("state")
        ).first()
        # Each iteration resolves at least the node nearest a root, so no progress means the rest lead into cycles.
        if not unresolved_count or not resolved_count:
            break
        ancestors = union_all(current, *resolved_dfs).select(
            F.col("node").alias("root"), F.struct("*").alias("above")
        )
        jump_cols = {
            "root": "above.root",
            "depth": F.col("depth") + F.col("above.depth"),
            "state": "above.state",
        }
        resolved_dfs.append(current.where(~is_unresolved))
        current = stage(
            current.where(is_unresolved)
            .join(ancestors, "root")
            .select("node", *named(jump_cols)),
            "ancestors",
        )

    root_cols = {
        "root": "node",
        "depth": F.lit(0).cast("long"),
        "state": F.lit("complete"),
    }
    return union_all(
        edges.where(F.col("parent").isNull()).select("node", *named(root_cols)),
        *resolved_dfs,
        current.where(~is_unresolved),
        current.where(is_unresolved).select("node", F.lit("loop").alias("state")),
    ).withColumnRenamed("node", node_col)
