"""Connected components over 64-bit node ids using partition-local union-find (Kim, Han and Park, 2022).

Nodes are hash-partitioned. In each iteration, a partition runs union-find on all edges incident to its nodes and
rewrites them: each node points to the smallest node of its tree in the same partition, and only that node points to
the root. This avoids skew: even a component with a third of all nodes has no hub whose edges all land in one task.
Each iteration costs one shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    pmod,
    xxhash64,
)

from tillwise.llm.tasks import compute_num_partitions, materialize_to_storage

EDGES_PER_PARTITION = 500_000

_ITERATION_SCHEMA = (
    "node bigint, parent bigint, component bigint, is_home boolean, is_settled boolean"
)


def connected_components(
    input_edges: DataFrame, edges_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each ``node`` linked in a two-column edge list with its ``component``, identified by its smallest node."""
    edges = materialize_to_storage(
        input_edges.select(
            greatest(*input_edges.columns).alias("node"),
            least(*input_edges.columns).alias("parent"),
        )
    )
    num_partitions = compute_num_partitions(
        input_edges.sparkSession, edges.count(), edges_per_part
    )

    def run_iteration(df: DataFrame, target_partitions: Column) -> DataFrame:
        partition_cols = {
            f"{endpoint}_part": pmod(xxhash64(endpoint), num_partitions)
            for endpoint in ("node", "parent")
        }
        keyed_df = (
            df.select("node", "parent")
            .filter(col("node") != col("parent"))
            .withColumns(partition_cols)
        )
        grouped = keyed_df.withColumn("part", explode(target_partitions)).groupBy(
            "part"
        )
        return materialize_to_storage(
            grouped.applyInArrow(
                lambda table: _update_parents(table, num_partitions), _ITERATION_SCHEMA
            )
        )

    # The input may have high-degree hubs, so the first iteration routes each edge only to its larger endpoint.
    edges = run_iteration(edges, array("node_part"))
    while True:
        edges = run_iteration(edges, array_distinct(array("node_part", "parent_part")))
        if edges.filter(~col("is_settled")).count() == 0:
            return edges.filter("is_home").select("node", "component")


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair, updating ``roots`` in place to the smallest root of each merged set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _update_parents(edges: pa.Table, num_partitions: int) -> pa.Table:
    """Return every node in a partition's edges with its new parent. The partition has converged if no edge changes."""
    endpoints = np.stack(
        [edges[endpoint].to_numpy() for endpoint in ("node", "parent")]
    )
    nodes, (children, parents) = np.unique(endpoints, return_inverse=True)
    partition_ids = np.empty(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    partition_ids[children], partition_ids[parents] = (
        edges["node_part"].to_numpy(),
        edges["parent_part"].to_numpy(),
    )
    union_roots(roots, children, parents)

    _, local_roots, group_ids = np.unique(
        roots * num_partitions + partition_ids, return_index=True, return_inverse=True
    )
    new_parents = local_roots[group_ids]
    new_parents[local_roots] = roots[local_roots]
    return pa.table(
        {
            "node": nodes,
            "parent": nodes[new_parents],
            "component": nodes[roots],
            "is_home": partition_ids == edges["part"][0].as_py(),
            "is_settled": np.full(
                len(nodes), np.array_equal(new_parents[children], parents)
            ),
        }
    )
