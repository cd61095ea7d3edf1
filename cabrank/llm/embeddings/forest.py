"""Build a random projection forest over distributed vectors.

Each level of each tree has a random hyperplane through the origin. A vector is assigned to the child on its side
of the plane, or spills into both children if it is close to the plane. These assignments are precomputed as two
bitmasks per tree, so each iteration shuffles only narrow rows to count points per node and split oversized nodes.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftleft,
    transform,
    when,
)

from cabrank.operators.sizing import broadcast_if_small
from cabrank.shipping import ship_package
from cabrank.workspace import Store

# A node ID packs the tree index, a sentinel 1 bit, and one bit per branch on the path from the root.
MAX_DEPTH = 46
# Extra depth allowed beyond what a balanced tree needs. Leaves that are still oversized are compared in tiles.
EXTRA_LEVELS = 4
MIN_LEVELS_PER_PASS = 2


@dataclass(frozen=True)
class Forest:
    """Forest parameters. The tree count is set so a pair at the threshold shares a leaf with probability `recall`.

    `spill` is the margin around a hyperplane, in standard deviations, within which a vector goes to both children.
    """

    leaf_size: int = 512
    spill: float = 0.1
    recall: float = 0.999
    seed: int = 0

    def levels_for(self, size: Column) -> Column:
        """Return the number of balanced splits needed to reduce a node of this size to `leaf_size`."""
        child_fraction = NormalDist().cdf(self.spill)
        return greatest(
            lit(0), ceil(log(self.leaf_size / size) / math.log(child_fraction))
        ).cast("int")

    def parting_chance(self, cosine: float) -> float:
        """Return an upper bound on the probability that two vectors share no child after one split."""
        distance = math.sqrt(max(2 - 2 * cosine, 1e-12))
        margin = 2 * self.spill / distance
        normal = NormalDist()
        expected_excess = (
            2 * distance * (normal.pdf(margin) - margin * normal.cdf(-margin))
        )
        return min(
            expected_excess * normal.pdf(0) / math.sqrt((1 + cosine) / 2),
            math.acos(cosine) / math.pi,
        )

    def trees_for(self, depth: int, cosine: float) -> int:
        miss_prob = 1 - (1 - self.parting_chance(cosine)) ** depth
        return (
            max(1, math.ceil(math.log(1 - self.recall) / math.log(miss_prob)))
            if miss_prob > 0
            else 1
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Stack vectors of equal dimension into L2-normalized rows. Prescaling avoids overflow and underflow."""
    matrix = np.stack(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_leaves(
    points: DataFrame, forest: Forest, cosine: float, store: Store
) -> DataFrame:
    """Return the sorted `leaves` of each `point`. Each `space` gets its own trees, with depth based on its size."""
    required_levels = forest.levels_for(count("*"))
    depth_limit = when(
        required_levels > 0, least(required_levels + EXTRA_LEVELS, lit(MAX_DEPTH))
    ).otherwise(0)
    spaces = store(
        points.groupBy("space").agg(
            required_levels.alias("levels"), depth_limit.alias("depth_limit")
        )
    )
    max_depth = spaces.agg(F.max("depth_limit")).first()[0] or 0
    masks = _compute_branch_masks(
        points, forest, forest.trees_for(max_depth, cosine), max_depth
    )

    roots = store(
        points.select("point", "space", masks.alias("masks")).join(
            broadcast_if_small(spaces), "space"
        )
    )
    nodes = (
        roots.select("*", posexplode("masks").alias("tree", "mask"))
        .filter("tree = 0 OR depth_limit > 0")
        .withColumns({"path": lit(1).cast("bigint"), "depth": lit(0)})
        .drop("masks")
    )
    leaves = nodes.limit(0)
    while True:
        children = _descend(nodes)
        node_keys = ["space", "tree", "path"]
        remaining_levels = forest.levels_for(count("*"))
        oversized_nodes = store(
            children.groupBy(*node_keys)
            .agg(remaining_levels.alias("levels"))
            .filter("levels > 0")
        )
        levels = least(
            greatest("levels", lit(MIN_LEVELS_PER_PASS)),
            col("depth_limit") - col("depth"),
        )
        frontier = children.join(broadcast_if_small(oversized_nodes), node_keys, "left")
        frontier = store(
            frontier.withColumn("levels", when(col("levels") > 0, levels).otherwise(0))
        )
        leaves = leaves.unionByName(frontier.filter("levels = 0"))
        nodes = frontier.filter("levels > 0")
        if nodes.isEmpty():
            leaf_id = shiftleft(col("tree").cast("bigint"), MAX_DEPTH + 1) + col("path")
            return leaves.groupBy("point").agg(
                array_sort(collect_list(leaf_id)).alias("leaves")
            )


def _compute_branch_masks(
    points: DataFrame, forest: Forest, num_trees: int, depth: int
) -> Column:
    """Return `left` and `right` bitmasks per tree, marking the levels at which a vector takes each branch."""
    ship_package(points.sparkSession)

    @arrow_udf("array<struct<left: bigint, right: bigint>>")
    def compute_masks(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        rows = vectors.to_numpy(zero_copy_only=False)
        left, right = np.zeros((2, len(rows), num_trees), np.int64)
        level_bits = 1 << np.arange(depth)
        for dim in np.unique(dims):
            has_dim = dims == dim
            unit_vectors = normalize_vectors(rows[has_dim])
            for tree in range(num_trees):
                projections = (
                    unit_vectors
                    @ np.random.default_rng([forest.seed, tree])
                    .standard_normal((depth, dim))
                    .T
                )
                left[has_dim, tree] = (projections < forest.spill) @ level_bits
                right[has_dim, tree] = (projections >= -forest.spill) @ level_bits
        mask_pairs = pa.StructArray.from_arrays(
            [left.ravel(), right.ravel()], ["left", "right"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * num_trees, mask_pairs
        )

    return compute_masks("vector")


def _descend(nodes: DataFrame) -> DataFrame:
    """Advance each row down the tree by `levels`, emitting one row per node reached."""

    def expand_paths(paths: Column, level: Column) -> Column:
        def get_child_paths(side: str, branch_bit: int) -> Column:
            takes_branch = getbit(col("mask")[side], level) == 1
            return transform(
                F.filter(paths, lambda _: takes_branch),
                lambda path: 2 * path + branch_bit,
            )

        return concat(get_child_paths("left", 0), get_child_paths("right", 1))

    level_range = F.slice(
        sequence("depth", col("depth") + col("levels")), 1, col("levels")
    )
    descendants = nodes.withColumn(
        "path", explode(aggregate(level_range, array("path"), expand_paths))
    )
    return descendants.withColumn("depth", col("depth") + col("levels")).drop("levels")
