"""Distributed connected components over an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from cabrank.llm.common.batches import Columns, map_batches
from cabrank.operators.sizing import broadcast_if_small
from cabrank.workspace import Store

# Number of edges contracted at a time, which takes about 100 MB of memory.
EDGES_PER_BLOCK = 1_000_000


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return `id` and `component` (the smallest reachable id) for every node that is not its component's root.

    `edges` must be materialized and have two id columns. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Two steps alternate until every component is a star graph: union-find contracts bounded blocks of
    edges, then a round of joins merges components across blocks.
    """
    while True:
        edges = store(_contract_edges(edges))
        roles_by_node = edges.selectExpr(
            "stack(2, id, 1, component, 0) AS (node, is_child)"
        ).groupBy("node")
        # Converged when every node is either a root or a child with exactly one parent, but not both.
        if (
            roles_by_node.agg(expr("sum(is_child) + max(1 - is_child) AS roles"))
            .filter("roles > 1")
            .count()
            == 0
        ):
            return edges
        edges = store(_hook_and_shortcut(edges, store))


def find_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each of `size` nodes, using vectorized union-find."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each block of edges into one star graph per local connected component."""
    block_size = EDGES_PER_BLOCK

    def contract_block(block: list[pa.RecordBatch]) -> Columns:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in pa.Table.from_batches(block)],
            return_inverse=True,
        )
        roots = nodes[find_roots(len(nodes), *endpoints.reshape(2, -1))]
        return nodes[nodes != roots], roots[nodes != roots]

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block = []
        for batch in batches:
            if sum(map(len, block)) >= block_size:
                yield contract_block(block)
                block = []
            block.append(batch)
        if block:
            yield contract_block(block)

    num_partitions = max(1, math.ceil(edges.count() / block_size))
    return map_batches(
        edges.dropna().coalesce(num_partitions),
        contract_partition,
        "id bigint, component bigint",
    )


def _hook_and_shortcut(edges: DataFrame, store: Store) -> DataFrame:
    """Hook each node's other parents to its smallest parent, then apply one round of pointer jumping.

    Each pass halves the path lengths. The minimum parents are aggregated map-side and then materialized, because
    AQE only splits a skewed join when both sides are plain tables.
    """
    parents = broadcast_if_small(
        store(edges.groupBy("id").agg(F.min("component").alias("parent")))
    )
    hooked = edges.join(parents, "id").selectExpr(
        "IF(component = parent, id, component) AS id", "parent"
    )
    with_grandparents = hooked.join(
        parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return with_grandparents.select(
        "id", coalesce("grandparent", "parent").alias("component")
    ).distinct()


def with_component(
    df: DataFrame, components: DataFrame, key: str = "id", output_col: str = "component"
) -> DataFrame:
    """Add each row's component id by joining on `key`. An isolated node is its own component."""
    joined = df.join(broadcast_if_small(components.toDF(key, output_col)), key, "left")
    return joined.withColumn(output_col, coalesce(output_col, key))
