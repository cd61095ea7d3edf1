"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, size

from cabrank.llm import queries
from cabrank.llm.embeddings import Forest, group_similar_vectors
from cabrank.llm.embeddings.forest import EXTRA_LEVELS, MAX_DEPTH, assign_leaves
from cabrank.llm.equivalent_sql import VECTOR_COMPONENTS_SQL
from cabrank.workspace import stored
from tests.llm.support import components, corpus, to_pandas, with_conflicting_columns
from tests.support.compare import assert_same_rows, run_sql, to_tuples

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def to_rows(vectors):
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]


def test_deep_trees_match_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    bases = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(bases[:1000], 0.9301, rng),
            make_vectors_at_cosine(bases[1000:], 0.9299, rng),
        ]
    )
    result_pdf = to_pandas(
        group_similar_vectors(
            corpus(spark, to_rows(vectors), SCHEMA), 0.93, Forest(leaf_size=32)
        )
    )
    is_above = result_pdf.vec_id % 2000 < 1000
    assert (
        result_pdf.n_links[is_above].mean() >= 0.99
        and result_pdf.n_links.max() == 1
        and not result_pdf.n_links[~is_above].any()
    )


def test_counts_edges_once_for_dense_cluster_and_exact_duplicates(spark):
    rng = np.random.default_rng(1)
    centre = normalize_vectors(rng.standard_normal((1, 32)))
    cluster = make_vectors_at_cosine(centre.repeat(400, axis=0), 0.995, rng)
    vectors = np.vstack(
        [rng.standard_normal((500, 32)), cluster, centre.repeat(300, axis=0)]
    ).astype(np.float32)
    vectors = rng.permutation(vectors)
    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.93
    )
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    result_df = group_similar_vectors(
        corpus(spark, to_rows(vectors), SCHEMA),
        0.93,
        Forest(leaf_size=64),
        tile_load=100,
    )
    assert_same_rows(result_df, expected)


def test_splits_oversized_nodes_and_assigns_some_vectors_to_extra_leaves(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 16)) + 0.6
    points_df = corpus(
        spark, to_rows(vectors), "point bigint, vector array<float>, space int"
    )
    leaves_df = assign_leaves(
        points_df, Forest(leaf_size=100, recall=0.9), 0.93, stored
    )
    leaf_sizes = to_pandas(
        leaves_df.select(explode("leaves").alias("leaf")).groupBy("leaf").count()
    )
    depths = leaf_sizes.leaf.map(
        lambda leaf: (leaf % (2 << MAX_DEPTH)).bit_length() - 1
    )
    leaves_per_point = to_pandas(leaves_df.select(size("leaves").alias("n"))).n
    assert (
        len(leaves_per_point) == 3000
        and leaves_per_point.max() > leaves_per_point.min() > 1
    )
    assert (
        depths.max() == depths.min() + EXTRA_LEVELS
        and leaf_sizes["count"][depths < depths.max()].max() <= 100
    )
    assert leaf_sizes["count"].max() < 300


def test_query_matches_sql_on_edge_case_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    vectors = [
        ([1.0, 0.0], 1),
        ([5.0, 1.0], 1),
        ([5.0, 3.0], 1),
        ([1.0, 0.0], 1),
        ([1e-30, 0.0], 1),
        ([3e38, 1.0], 1),
    ]
    vectors += [
        ([1.0, 0.0], 2),
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0, 0.0], 1),
        ([-1.0, 0.0], 1),
    ]
    vectors += [(vector, 1) for vector in invalid_vectors * 2]
    embeddings_df = corpus(
        spark, [(i - 3, *row) for i, row in enumerate(vectors)], SCHEMA
    )
    pq.write_table(embeddings_df.toArrow(), tmp_path / "embeddings.parquet")
    expected = to_tuples(run_sql(VECTOR_COMPONENTS_SQL, str(tmp_path)))
    assert sorted(expected)[:3] == [
        (-3, 4, -3, True),
        (-2, 5, -3, False),
        (-1, 1, -3, False),
    ]
    assert_same_rows(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (4, [0.0, 1.0], 1),
        (2, [0.0, 2.0], 1),
    ]
    result_df = group_similar_vectors(
        with_conflicting_columns(corpus(spark, rows, SCHEMA)), 0.93, within="label"
    )
    assert_same_rows(
        result_df, [(None, 0, None, True), *[(4, 1, 2, False)] * 3, (2, 1, 2, True)]
    )


def test_empty_input_returns_no_groups_and_invalid_threshold_raises(spark):
    assert group_similar_vectors(corpus(spark, [], SCHEMA), 0.93).isEmpty()
    with pytest.raises(ValueError, match="min_cosine"):
        group_similar_vectors(corpus(spark, [], SCHEMA), 93)
