"""Compare vectors within each leaf of the forest, count their links, and group them into connected components."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from cabrank.llm.common.components import (
    connected_components,
    find_roots,
    with_component,
)
from cabrank.llm.common.tiles import Tile, compare_in_tiles
from cabrank.llm.embeddings.forest import Forest, assign_leaves, normalize_vectors
from cabrank.operators.sizing import broadcast_if_small
from cabrank.workspace import Store, scratch_tables, stored

TILE_SIZE = 1024


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float,
    forest: Forest = Forest(),
    *,
    within: str | None = None,
    id_column: str = "vec_id",
    vector: str = "embedding",
    tile_load: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's integer id, `n_links`, `component_id` (smallest reachable id) and `kept` (true for that id).

    Two rows are linked if they have the same `within` value, share a leaf, and have a double-precision cosine
    similarity of at least `min_cosine`. Identical vectors are deduplicated first and weighted by their count. Links are
    counted within each tile, which emits only a star graph per component, so pairs are never materialized as rows.

    A row has no links if its vector is null, empty, all zeros or contains a null or non-finite value, or if its
    `within` value or id is null. A null id also gives a null component. Vectors of different dimensions never link.
    Rows with duplicate ids are all returned and counted, and share one component. Other columns are ignored, and
    an empty input gives an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    label = col(within) if within else lit(0)
    keyed = _add_point_keys(
        vectors.select(col(id_column).cast("bigint"), label, vector).toDF(
            "id", "label", "vector"
        )
    )

    with scratch_tables(vectors.sparkSession) as store:
        by_vector = keyed.filter("point IS NOT NULL").groupBy(
            "point", "space", "vector"
        )
        points = store(
            by_vector.agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        points_with_leaves = store(
            points.join(assign_leaves(points, forest, min_cosine, store), "point")
        )
        edges = store(_compare_leaves(points_with_leaves, min_cosine, tile_load, store))

        duplicate_links = points.select(
            "point", "id", (col("copies") - 1).alias("links")
        )
        by_point = duplicate_links.union(edges.drop("root")).groupBy("point")
        link_counts = by_point.agg(
            F.min("id").alias("first"), F.sum("links").alias("n_links")
        ).filter("n_links > 0")
        with_counts = store(
            keyed.select("id", "point").join(store(link_counts), "point", "left")
        )
        components = connected_components(
            edges.select("id", "root").union(with_counts.select("id", "first")), store
        )
        return stored(
            with_component(with_counts, components).select(
                col("id").alias(id_column),
                coalesce("n_links", lit(0)).alias("n_links"),
                col("component").alias("component_id"),
                col("id").eqNullSafe(col("component")).alias("kept"),
            )
        )


def _add_point_keys(df: DataFrame) -> DataFrame:
    """Add the blocking key `space` and the 128-bit deduplication key `point`, which is null if the row can't link."""
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    digest = struct(
        xxhash64("label", "vector").alias("high"),
        xxhash64(lit(1), "label", "vector").alias("low"),
    )
    point_key = when(is_valid & expr("id IS NOT NULL AND label IS NOT NULL"), digest)
    return df.withColumns(
        {"space": xxhash64("label", size("vector")), "point": point_key}
    )


def _compare_leaves(
    points_with_leaves: DataFrame, min_cosine: float, tile_load: int, store: Store
) -> DataFrame:
    leaf_key = ["space", "leaf"]
    members = points_with_leaves.select(
        "*", "point.*", explode("leaves").alias("leaf")
    ).drop("point")
    leaf_sizes = store(
        members.groupBy(*leaf_key).agg(
            count("*").alias("asking_load"), count("*").alias("total_load")
        )
    )
    return compare_in_tiles(
        members.join(broadcast_if_small(leaf_sizes), leaf_key).withColumn(
            "asks", lit(True)
        ),
        leaf_key,
        partial(_find_tile_edges, min_cosine=min_cosine),
        "point struct<high: bigint, low: bigint>, id bigint, root bigint, links bigint",
        tile_load,
    )


def _find_tile_edges(tile: Tile, min_cosine: float) -> Iterator[tuple]:
    """Yield each linked point's key and id, with its smallest reachable id and link count within this tile."""
    unit_vectors = normalize_vectors(tile["vector"])
    queries = np.flatnonzero(tile["asks"])
    candidates = np.flatnonzero(tile["answers"])
    adjacency = (unit_vectors[queries] @ unit_vectors[candidates].T >= min_cosine) & (
        queries[:, None] != candidates
    )

    # A pair may share several leaves. To avoid double counting, skip it if both leaf lists have an earlier one in common.
    candidates_by_leaf = _group_by_earlier_leaf(tile, candidates, adjacency.any(axis=0))
    for leaf, rows in _group_by_earlier_leaf(
        tile, queries, adjacency.any(axis=1)
    ).items():
        adjacency[np.ix_(rows, candidates_by_leaf[leaf])] = False

    rows, columns = np.nonzero(adjacency)
    src, dst = queries[rows], candidates[columns]
    link_counts = np.bincount(src, tile["copies"][dst], len(unit_vectors)).astype(
        np.int64
    )
    roots = find_roots(len(unit_vectors), src, dst)
    for idx in np.flatnonzero(
        (link_counts > 0) | (roots != np.arange(len(unit_vectors)))
    ):
        yield (tile["high"][idx], tile["low"][idx]), tile["id"][idx], tile["id"][
            roots[idx]
        ], link_counts[idx]


def _group_by_earlier_leaf(
    tile: Tile, members: np.ndarray, has_links: np.ndarray
) -> dict[int, list[int]]:
    """Map each leaf that precedes this tile's leaf to the positions in `members` of its linked points."""
    positions_by_leaf = defaultdict(list)
    for position in np.flatnonzero(has_links).tolist():
        leaves = tile["leaves"][members[position]]
        for leaf in leaves[leaves < tile["leaf"][0]].tolist():
            positions_by_leaf[leaf].append(position)
    return positions_by_leaf
