"""Connected components of a graph given as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmill.distributed.scratch import scratch_scope
from hearthmill.llm.frames import stored

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    has_parent = nodes != nodes[root]
    return nodes[has_parent], nodes[root[has_parent]]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in `edges` (`node`, `parent`) to the smallest node in its component, returned as `parent`.

    The smallest node itself gets no row. Each task contracts its partition of the edges into stars. Edges are
    partitioned by their larger endpoint, so the centre of a large star is never a partition key, and a node with
    several parents merges them. Between iterations, pointer jumping redirects every edge to its parent's parent,
    which halves the length of chains.
    """
    edges = stored(
        edges.selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        ),
        "links",
    )
    num_partitions = math.ceil(edges.count() / links_per_task)
    while num_partitions:
        edges = stored(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            ),
            "stars",
        )
        if _is_star_forest(edges):
            break
        min_parents = stored(
            edges.groupBy(F.col("node").alias("via")).agg(
                F.min("parent").alias("above")
            ),
            "parents",
        )
        edges = edges.join(min_parents, F.col("parent") == F.col("via"), "left").select(
            "node", F.coalesce("above", "parent").alias("parent")
        )
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        ]
        yield pa.record_batch(
            list(compute_spanning_edges(*endpoints)), ["node", "parent"]
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, is_parent)"
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group` and `component_id` to `nodes`: the minimum `node` and `first_id` in each node's component."""
    singleton_defaults = {
        "group": F.coalesce("group", "node"),
        "component_id": F.coalesce("component_id", "first_id"),
    }
    with scratch_scope(nodes.sparkSession) as keep:
        stars = connected_components(edges).withColumnRenamed("parent", "group")
        members = stars.union(stars.select("group", "group").distinct())
        component_ids = (
            members.join(nodes, "node")
            .groupBy("group")
            .agg(F.min("first_id").alias("component_id"))
        )
        labelled = nodes.join(
            members.join(stored(component_ids, "component-ids"), "group"),
            "node",
            "left",
        )
        return keep(stored(labelled.withColumns(singleton_defaults), "components"))
