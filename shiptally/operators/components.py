"""Distributed connected components, computed without collecting the graph to the driver."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiptally.operators.frames import prepare_for_skew_join
from shiptally.sources.scratch import discard, materialize_measuring

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` holds the endpoints of each undirected edge as `node` and `root`, in either order. In
    each iteration, tasks contract their local edges into stars, then pointer jumping redirects each
    edge to its root's root, halving long chains. Star edges are partitioned by leaf, so even a very
    large component stays spread across tasks. Every iteration is materialized to shared scratch
    storage.
    """

    def contract_edges(df: DataFrame) -> tuple[DataFrame, int]:
        return materialize_with_task_count(
            df.mapInArrow(
                lambda batches: _contract_to_stars(batches, links_per_task), LINK_SCHEMA
            )
        )

    def materialize_with_task_count(df: DataFrame) -> tuple[DataFrame, int]:
        df, stats = materialize_measuring(df, links=count("*"))
        return df, 1 + stats["links"] // links_per_task

    previous_edges, num_tasks = materialize_with_task_count(
        edges.select("node", "root")
    )
    edges, num_tasks = contract_edges(previous_edges.coalesce(num_tasks))
    while True:
        discard(previous_edges)
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy(col("node").alias("via")).agg(
            F.min("root").alias("onward")
        )
        shortcuts = edges.join(
            prepare_for_skew_join(parents), col("root") == col("via"), "left"
        )
        shortcuts = shortcuts.selectExpr("node", "coalesce(onward, root) AS root")
        previous_edges, (edges, num_tasks) = edges, contract_edges(
            shortcuts.repartition(2 * num_tasks, "node")
        )


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity, linking each node to its component's minimum."""
    nodes, endpoint_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoint_idx, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_to_stars(batches, flush_threshold: int):
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        num_buffered += len(batch)
        if num_buffered >= flush_threshold:
            yield pa.record_batch(
                list(spanning_stars(*np.hstack(buffer))), ["node", "root"]
            )
            buffer, num_buffered = [], 0
    if buffer:
        yield pa.record_batch(
            list(spanning_stars(*np.hstack(buffer))), ["node", "root"]
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a leaf and a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("has_root") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
