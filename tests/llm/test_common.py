"""Tests for the utilities shared by the corpus operators."""

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cabrank.llm.common.batches import iter_slices, with_computed_columns
from cabrank.llm.common.components import connected_components
from cabrank.llm.common.sampling import collect_sample, downsample
from cabrank.llm.common.tiles import compare_in_tiles
from cabrank.llm.common.words import NON_WHITESPACE, Words
from cabrank.session import scoped_settings
from cabrank.sources.datasets import create_small_df
from cabrank.workspace import stored
from tests.llm.support import components, corpus
from tests.support.builders import get_physical_plan
from tests.support.compare import to_tuples


@settings(deadline=None)
@given(st.lists(st.text("ab\0é😀 \n", max_size=40), min_size=1, max_size=6))
def test_word_and_shingle_hashes_match_iff_values_match(texts):
    words = Words(pa.array(["skipped", *texts])[1:], NON_WHITESPACE)
    tokenized = [re.findall(r"[^ \n]+", text) for text in texts]
    all_tokens = [token for tokens in tokenized for token in tokens]
    assert words.strings().to_pylist() == all_tokens and words.counts.tolist() == list(
        map(len, tokenized)
    )
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )

    trigrams = [
        tuple(tokens[i : i + 3])
        for tokens in tokenized
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    hashes, _ = words.shingles(3)
    assert (
        len(set(zip(trigrams, hashes, strict=True)))
        == len(set(trigrams))
        == len(set(hashes))
    )


def test_slices_preserve_whole_texts_and_order():
    texts = ["", "a" * 25, "b", "c" * 4, "", "d" * 9]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts), 10)]
    assert len(batches) > 2 and sum(batches, []) == texts


def test_filter_on_computed_column_evaluates_udf_once(spark):
    def compute_lengths(texts):
        return [[len(text) for text in texts.to_pylist()]]

    malformed_df = corpus(
        spark, [(1, b"a\xffb"), (2, None)], "doc_id bigint, text binary"
    )
    result_df = with_computed_columns(
        malformed_df, "text", compute_lengths, "size int"
    ).filter("size > 0")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert to_tuples(result_df.select("doc_id", "size")) == [(1, 3)]


@pytest.mark.parametrize(
    "edges_per_block", [10**6, 1], ids=["one_block", "joins_alone"]
)
def test_connected_components_on_chains_stars_and_random_edges(
    spark, monkeypatch, edges_per_block
):
    monkeypatch.setattr(
        "cabrank.llm.common.components.EDGES_PER_BLOCK", edges_per_block
    )
    rng = random.Random(1)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *((999, n) for n in range(200, 400)),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)] + [
        (500, 500),
        (3, 2),
    ]
    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)}
    ):
        result_df = connected_components(
            create_small_df(spark, [*edges, (7, None)], "a bigint, b bigint"), stored
        )
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(to_tuples(result_df)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_compares_each_query_candidate_pair_once_in_bounded_tiles(spark):
    def emit_pairs(tile):
        for query_id in tile["id"][tile["asks"]]:
            for candidate_id in tile["id"][tile["answers"]]:
                yield query_id, candidate_id, len(tile["id"])

    groups = {"large": range(300), "small": range(300, 304)}
    rows = [
        (name, n, n % 3 == 0, len(ids[::3]), len(ids))
        for name, ids in groups.items()
        for n in ids
    ]
    members_df = create_small_df(
        spark,
        rows,
        "name string, id bigint, asks boolean, asking_load int, total_load int",
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = to_tuples(
            compare_in_tiles(
                members_df, ["name"], emit_pairs, "a bigint, b bigint, size int", 25
            )
        )
    expected = [
        (query_id, candidate_id)
        for ids in groups.values()
        for query_id in ids[::3]
        for candidate_id in ids
    ]
    assert (
        Counter(row[:2] for row in pairs) == Counter(expected)
        and max(row[2] for row in pairs) < 100
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def sample_ids(df, limit):
        return collect_sample(downsample(df, limit, "id"), limit)["id"].to_pylist()

    df = spark.range(5000)
    assert 70 < len(sample_ids(df, 100)) <= 100 and sample_ids(df, 100) == sample_ids(
        df.repartition(7), 100
    )
    assert (
        len(sample_ids(df.withColumn("id", lit(1)), 4999)) <= 4999
        and len(sample_ids(df, 5000)) == 5000
    )
