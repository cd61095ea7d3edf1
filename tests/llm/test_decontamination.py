"""Tests for benchmark decontamination against a brute-force comparison of synthetic items and documents."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext

from cabrank.llm import queries
from cabrank.llm.decontamination import drop_contaminated, find_leaks
from cabrank.llm.decontamination.fingerprints import HammingIndex, simhash_windows
from tests.llm.support import (
    corpus,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.builders import get_physical_plan
from tests.support.compare import assert_same_rows, to_tuples

BENCHMARK_ITEMS = [(i, generate_text(("item", i), 5 + 3 * i)) for i in range(100)]


def benchmark(spark, rows):
    return corpus(spark, rows, "item_id bigint, text string")


def brute_force_contamination(documents, items):
    def extract_shingles(text):
        tokens = re.findall(r"[^\W_]+", text.lower().replace("ß", "ss"))
        return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}

    shingles_by_item = {item_id: extract_shingles(text) for item_id, text in items}
    counts = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )
    total_weights = {
        item_id: sum(1 / counts[s] for s in shingles)
        for item_id, shingles in shingles_by_item.items()
    }
    containment_scores = (
        (
            doc_id,
            item_id,
            sum(1 / counts[s] for s in item_shingles & doc_shingles)
            / total_weights[item_id],
        )
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in documents
        )
        for item_id, item_shingles in shingles_by_item.items()
    )
    return [row for row in containment_scores if row[2] >= 0.8 - 1e-12]


def test_simhash_is_bitwise_majority_of_included_word_hashes():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64 - 1, 20_000, np.uint64)
    mask = rng.random(20_000) < 0.8
    hashes[9000:9400], mask[9000:9400] = 2**64 - 1, True
    starts = {
        width: np.arange(0, len(hashes) - width + 1, 97) for width in (1, 22, 255)
    }
    for width, fingerprints in simhash_windows(hashes, mask, starts).items():
        for start, fingerprint in zip(starts[width], fingerprints, strict=True):
            included_hashes = hashes[start : start + width][mask[start : start + width]]
            bit_counts = (
                (included_hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1
            ).sum(axis=0)
            assert fingerprint == sum(
                1 << bit
                for bit in range(64)
                if 2 * bit_counts[bit] > len(included_hashes)
            )


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 9])
def test_hamming_index_radius_search_is_exact(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64 - 1, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(3000)
    ]
    probes = np.tile(indexed, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        set(zip(*HammingIndex(indexed, radius).search(probes)))
        == set(map(tuple, expected))
        and len(expected) == 1500
    )


@pytest.mark.parametrize(
    "words_per_block", [10**6, 6000], ids=["one_block", "three_blocks"]
)
def test_detects_copies_and_long_excerpts_across_lengths_and_offsets(
    spark, words_per_block
):
    texts = []
    for item_id, item in BENCHMARK_ITEMS:
        tokens = item.split()
        max_dropped = (len(tokens) - 4) // 5
        reformatted = "“" + " — ".join(tokens).upper()
        for variant in (
            item,
            reformatted,
            " ".join(tokens[max_dropped:]),
            " ".join(tokens[max_dropped + 1 :]),
        ):
            texts.append(
                f"{generate_text((item_id, 'before'), item_id % 13)} {variant} {generate_text((item_id, 'after'), item_id % 3)}"
            )
    rows = list(enumerate(texts))
    leaks_df = find_leaks(
        corpus(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS),
        words_per_block=words_per_block,
    )
    expected = brute_force_contamination(rows, BENCHMARK_ITEMS)
    assert len(expected) == 300 and "Exchange" not in get_physical_plan(leaks_df)
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)


def test_broadcasts_one_benchmark_block_at_a_time(spark, monkeypatch):
    original_broadcast = SparkContext.broadcast
    broadcasts = []
    active_counts = []

    def track_broadcast(sc, value):
        broadcasts.append(original_broadcast(sc, value))
        active_counts.append(
            sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        )
        return broadcasts[-1]

    monkeypatch.setattr(SparkContext, "broadcast", track_broadcast)
    leaks_df = find_leaks(
        corpus(spark, BENCHMARK_ITEMS[:10]),
        benchmark(spark, BENCHMARK_ITEMS[:10]),
        words_per_block=70,
    )
    assert active_counts == [1, 1, 1]
    assert_same_rows(leaks_df.select("doc_id", "item_id"), [(i, i) for i in range(10)])


def test_detects_edited_copies_without_false_positives(spark):
    rows = [
        (
            1000 * copy_id + item_id,
            f"{generate_text((copy_id, item_id), 20 + copy_id)} {replace_words(item, copy_id, 1 + item_id // 20)} and so on",
        )
        for item_id, item in BENCHMARK_ITEMS[:40]
        for copy_id in range(15)
    ]
    actual = set(
        to_tuples(
            find_leaks(corpus(spark, rows), benchmark(spark, BENCHMARK_ITEMS)).select(
                "doc_id", "item_id"
            )
        )
    )
    expected = {row[:2] for row in brute_force_contamination(rows, BENCHMARK_ITEMS)}
    assert actual == expected and len(expected) > 412


def test_detects_copies_with_insertions_up_to_threshold(spark):
    texts = [
        " ".join(
            (
                f"{word} {generate_text((item_id, pos), 9)}"
                if pos % interval == 0
                else word
            )
            for pos, word in indexed_words
        )
        for item_id, item in BENCHMARK_ITEMS
        for interval in (12, 15, 18, 21)
        for indexed_words in [enumerate(item.split(), 1)]
    ]
    expected = brute_force_contamination(enumerate(texts), BENCHMARK_ITEMS)
    leaks_df = find_leaks(
        corpus(spark, enumerate(texts)), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert 100 < len(expected) < 200
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)


def test_detects_leaked_question_without_shared_instructions(spark):
    questions = [(i, generate_text(("question", i), 30)) for i in range(100)]
    items = [
        (i, f"{generate_text('instructions', 120)} {question}")
        for i, question in questions
    ]
    rows = [
        (i, f"{generate_text(i, 100)} {question} {generate_text(-i - 1, 100)}")
        for i, question in questions
    ]
    expected = brute_force_contamination(rows, items)
    leaks_df = find_leaks(corpus(spark, rows), benchmark(spark, items))
    assert len(expected) == 100
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)


def test_detects_short_and_unsegmented_items_in_longer_texts(spark):
    items = [
        "Xylem",
        "red planet",
        "who wrote Hamlet?",
        "name the largest ocean",
        "天空很高，它为什么是蓝色的？",
    ]
    texts = [
        f"{generate_text(i, 20)} {item.upper()} {generate_text(-i - 1, 20)}"
        for i, item in enumerate(items[:4])
    ]
    texts += [
        f"请问{items[4]}没人知道",
        "planet red",
        "name the largest lake, or who wrote",
        "天空很高",
    ]
    leaks_df = find_leaks(
        corpus(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_same_rows(
        leaks_df, [*((i, i, 1.0, 20, 20 + i) for i in range(4)), (4, 4, 1.0, 2, 13)]
    )


def test_shared_boilerplate_is_not_flagged(spark):
    preamble = generate_text("instructions", 60)
    items = [(i, f"{preamble} {generate_text(('question', i), 10)}") for i in range(20)]
    leaks_df = find_leaks(
        corpus(spark, [(1, preamble), (2, f"Well: {items[7][1]}")]),
        benchmark(spark, items),
    )
    assert to_tuples(leaks_df) == [(2, 7, 1.0, 1, 70)]


def test_query_matches_brute_force(spark, large_data_dir):
    documents, items = (
        table(large_data_dir, name).iloc[:, :2].values
        for name in ("documents", "benchmark")
    )
    leak_counts = Counter(
        doc_id for doc_id, *_ in brute_force_contamination(documents, items)
    )
    expected = [
        (doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in documents
    ]
    assert leak_counts
    assert_same_rows(
        queries.benchmark_leaks(spark, large_data_dir).drop("similarity"), expected
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    item = BENCHMARK_ITEMS[9][1]
    items_df = with_conflicting_columns(
        benchmark(
            spark, [(1, item), (1, item), (2, None), (3, "?"), (None, "Yes, please")]
        )
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "yes please"),
        (4, "yes please, and more"),
        (5, f"{generate_text('long', 300_000)} {item}"),
    ]
    documents_df = with_conflicting_columns(
        corpus(spark, [*rows, (6, item), (6, item), (None, f"{item} " * 3000)])
    )
    leaks_df = find_leaks(documents_df, items_df).select(
        "doc_id", "item_id", "first_word"
    )
    assert_same_rows(
        leaks_df,
        [
            (3, None, 0),
            (4, None, 0),
            (5, 1, 300_000),
            (6, 1, 0),
            (6, 1, 0),
            (None, 1, 0),
        ],
    )
    clean_df = drop_contaminated(documents_df, items_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(clean_df.select("doc_id"), [(1,), (2,)])


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        corpus(spark, []), benchmark(spark, BENCHMARK_ITEMS[:3])
    ).isEmpty()
    assert find_leaks(
        corpus(spark, BENCHMARK_ITEMS[:3]), benchmark(spark, [])
    ).isEmpty()
