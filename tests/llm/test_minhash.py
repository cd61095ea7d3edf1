"""Tests for MinHash deduplication against a brute-force pairwise comparison of synthetic documents."""

import re
import string
from itertools import combinations

import numpy as np
import pytest

from cabrank.llm import queries
from cabrank.llm.equivalent_sql import DOCUMENT_COMPONENTS_SQL
from cabrank.llm.minhash import (
    Likeness,
    dedup,
    drop_near_duplicates,
    group_near_duplicates,
)
from cabrank.llm.minhash.sketches import fold_parity, parity_bitmap, compute_signature
from cabrank.llm.minhash.strays import stray_stars
from tests.llm.support import (
    components,
    corpus,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows

BIGRAM_CONFIG = Likeness(shingle_words=2)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(r"[^ \t-\r]+", text.translate(LOWER))
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components(shingles, edges).items()
    ]


def make_overlapping_sets(seed, size):
    """Return two sorted hash arrays with a Jaccard similarity of 0.8."""
    hashes = np.random.default_rng(seed).integers(0, 2**64 - 1, size, np.uint64)
    return np.sort(hashes[size // 10 :]), np.sort(hashes[: -size // 10])


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    estimates = [
        np.mean(
            np.equal(
                *(compute_signature(s, 240) for s in make_overlapping_sets(seed, size))
            )
        )
        for seed in range(100)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize("size", [10, 140, 3000])
def test_parity_bitmaps_never_overestimate_symmetric_difference(size):
    for seed in range(20):
        bitmaps = [
            parity_bitmap(hashes) for hashes in make_overlapping_sets(seed, size)
        ]
        for length in (8, len(bitmaps[0])):
            left, right = (fold_parity(bitmap, length) for bitmap in bitmaps)
            assert np.bitwise_count(left ^ right).sum() <= size // 5


def test_query_components_match_all_pairs_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_documents(spark, data_dir),
        DOCUMENT_COMPONENTS_SQL,
        data_dir,
    )


def test_skewed_buckets_near_threshold_match_brute_force_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(dedup, "FIRST_STAR_SIZE", 1)
    monkeypatch.setattr(dedup, "CROWD_TILES", 1)
    base_text = generate_text("crowd", 120)
    passage = generate_text("passage", 70)
    texts = [replace_words(base_text, i, 12 - i // 25) for i in range(300)] + [
        base_text.upper()
    ] * 50
    texts += [f"{passage} {generate_text(i, 15)}" for i in range(60)]
    chain_tokens = words("chain", 400)
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(300, 0, -10)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        group_near_duplicates(corpus(spark, rows), BIGRAM_CONFIG, tile_load=40),
        brute_force_clusters(rows, 2),
    )


def test_prunes_candidates_sharing_only_a_passage_before_tiling(spark, monkeypatch):
    def record_max_load(mixed_df, *args):
        max_loads.append(mixed_df.agg({"asking_load": "max"}).first()[0] or 0)
        return stray_stars(mixed_df, *args)

    max_loads = []
    monkeypatch.setattr(dedup, "stray_stars", record_max_load)
    monkeypatch.setattr(dedup, "CROWD_TILES", 1)
    rows = [
        (i, f"{generate_text('passage', 70)} {generate_text(i // 2, 25)} end{i}")
        for i in range(1200)
    ]
    result_df = group_near_duplicates(
        corpus(spark, rows), BIGRAM_CONFIG, tile_load=40
    ).select("doc_id", "component_id")
    assert_same_rows(result_df, [(doc_id, doc_id - doc_id % 2) for doc_id, _ in rows])
    assert max(max_loads) <= 40


def test_groups_near_duplicates_when_bucket_representative_matches_neither(spark):
    shared_texts = [generate_text(("shared", group), 150) for group in range(40)]
    rows = [
        (group, f"{text} {generate_text(('own', group), 45)}")
        for group, text in enumerate(shared_texts)
    ]
    rows += [
        (100 * copy_id + group, f"{text} end{copy_id}")
        for group, text in enumerate(shared_texts)
        for copy_id in (1, 2)
    ]
    result_df = group_near_duplicates(
        corpus(spark, rows), Likeness(shingle_words=2, bands=1, rows=1)
    )
    assert (
        result_df.filter("doc_id >= 200 AND component_id = doc_id - 100").count() >= 38
    )
    assert result_df.filter("doc_id < 200 AND NOT kept").isEmpty()


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE\t"),
        (6, "É"),
        (7, "é"),
        (None, "One"),
    ]
    rows += [
        (10, "a b c d e f"),
        (11, "a b c d e"),
        (12, "a b c d"),
        (20, long_text),
        (21, replace_words(long_text, 0, 99)),
    ]
    rows += [(30, "x y"), (30, "x y"), (30, "p q"), (-31, "p q")]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (None, 1, None),
    ]
    expected += [
        (10, 5, 10),
        (11, 4, 10),
        (12, 3, 12),
        *[(30, 1, -31)] * 3,
        (-31, 1, -31),
    ]
    expected = [(*row, row[0] == row[2]) for row in expected] + brute_force_clusters(
        rows[11:13], 2
    )
    assert_same_rows(
        group_near_duplicates(
            with_conflicting_columns(corpus(spark, rows)), BIGRAM_CONFIG
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text("kept", 200)
    rows = [
        (5, replace_words(text, 0, 1)),
        (3, text),
        (3, text),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    documents_df = with_conflicting_columns(corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "mine") for doc_id in (3, 8, 9, None, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(corpus(spark, [])).isEmpty()
