"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalytics.llm.tasks import ship_library
from natalytics.operators.skew import Threshold, join_summary
from natalytics.operators.staging import stage

# Maximum number of edges that a task contracts at a time.
MAX_LINKS_PER_TASK = Threshold("spark.natalytics.maxLinksPerTask", 1_000_000)

LINK_SCHEMA = "node long, parent long"


def stars(edges: pa.Table) -> pa.Table:
    """Contract edges into star graphs, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.table({"node": nodes, "parent": nodes[root]}).filter(nodes != nodes[root])


def _contract_links(edges: DataFrame) -> DataFrame:
    """Contract the edges into star graphs within each partition, in bounded chunks taken in file order."""
    max_edges = MAX_LINKS_PER_TASK.of(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if buffer and sum(map(len, buffer)) + len(batch) > max_edges:
                yield from stars(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
            buffer.append(batch)
        if buffer:
            yield from stars(pa.Table.from_batches(buffer)).to_batches()

    return edges.coalesce(edges.count() // max_edges + 1).mapInArrow(
        contract_partition, LINK_SCHEMA
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a child and a parent."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum(1 - F.col("is_parent")) + F.max("is_parent")).alias("roles")
    )
    return not role_counts.where(F.col("roles") > 1).count()


def _shortcut_links(edges: DataFrame) -> DataFrame:
    """Link each node's other parents to its smallest parent, and the node to its grandparent (pointer jumping)."""
    min_parents = stage(
        edges.groupBy("node").agg(F.min("parent").alias("best")), "parents"
    )
    relinked = (
        edges.join(min_parents, "node")
        .where(F.col("parent") != F.col("best"))
        .select("parent", "best")
    )
    shortcuts = join_summary(
        min_parents, min_parents.toDF("best", "further"), "best"
    ).select("node", F.coalesce("further", "best"))
    return relinked.union(shortcuts).toDF("node", "parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``parent``, omitting the smallest node itself.

    ``edges`` must have two non-null long columns. Each iteration contracts bounded chunks of edges within tasks, then
    halves the remaining paths with joins, until only star graphs remain. No task has to collect all edges of a node,
    so node degree is not limited.
    """
    ship_library(edges.sparkSession)
    edges = edges.toDF("node", "parent")
    while True:
        edges = stage(_contract_links(stage(edges, "links")), "stars")
        if _has_converged(edges):
            return edges
        edges = _shortcut_links(edges)
