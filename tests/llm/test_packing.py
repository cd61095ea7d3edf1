"""Test sequence packing against the tokenizer and a quadratic dynamic programming reference. All texts are synthetic."""

import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabrank.llm import queries
from cabrank.llm.common.words import NON_WHITESPACE, Words
from cabrank.llm.packing import CutCosts, assemble_sequences, pack
from cabrank.llm.packing.cuts import find_optimal_cuts, find_candidate_cuts
from cabrank.llm.packing.tokenizing import WordEncoder
from tests.llm.support import corpus, generate_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_tuples

END = queries.END_OF_DOCUMENT_ID
EDGE_CASE_STRINGS = [
    *"aΣİ1.' \n\t\v\xa0\x85\x1c\u0301\u2028😀\0",
    "'s",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_file):
    return WordEncoder(
        Tokenizer.from_file(tokenizer_file), cached_words=64, cached_tokens=200
    )


def get_token_ids(*pieces):
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


def assert_sequences_are_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)))
def test_cached_word_encoding_matches_full_text_encoding(
    forgetful_encoder, encode, parts
):
    ids = forgetful_encoder.encode(
        Words(pa.array(["".join(parts)]), NON_WHITESPACE)
    ).ids
    assert ids.tolist() == encode("".join(parts))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 150), st.booleans()), min_size=1, max_size=25))
def test_optimal_cuts_match_reference_minimum_cost(sentences):
    ends = np.cumsum([length for length, _ in sentences])
    doc_boundaries = np.unique(
        [0, *ends[[is_doc_end for _, is_doc_end in sentences]], ends[-1]]
    )
    positions, penalties = find_candidate_cuts(
        doc_boundaries, ends, 100, CutCosts(7, 30)
    )
    min_costs = {0: 0}
    for end, penalty in zip(positions[1:], penalties[1:], strict=True):
        min_costs[end] = penalty + min(
            cost + 100 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 100
        )
    cuts = find_optimal_cuts(positions, penalties, 100)
    assert (cuts[0], cuts[-1]) == (0, ends[-1]) and np.diff(cuts).max() <= 100
    assert (100 - np.diff(cuts)).sum() + penalties[
        np.isin(positions, cuts)
    ].sum() == min_costs[ends[-1]]


def test_prefers_padding_when_cheaper_than_splitting_a_document():
    def compute_cuts(penalty):
        candidates = find_candidate_cuts(
            np.array([0, 3, 6, 8]), np.arange(9), 4, CutCosts(penalty, 99)
        )
        return find_optimal_cuts(*candidates, 4).tolist()

    assert compute_cuts(penalty=3) == [0, 4, 8] and compute_cuts(penalty=5) == [
        0,
        3,
        6,
        8,
    ]


def test_query_packs_every_token_once_with_little_padding(spark, data_dir, encode):
    pieces = (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert assert_sequences_are_gapless(pieces, 4096) > 0.97
    documents = (
        table(data_dir, "documents").sort_values("doc_id")[["doc_id", "text"]].values
    )
    for (doc_id, text), (packed_id, doc_pieces) in zip(
        documents, groupby(pieces, lambda piece: piece.doc_id), strict=True
    ):
        ids = np.array([*encode(text), END], "<u4")
        doc_offset = 0
        for piece in doc_pieces:
            assert (packed_id, piece.start, piece.doc_tokens) == (
                doc_id,
                doc_offset,
                len(ids),
            )
            assert piece.ids_crc32 == zlib.crc32(
                ids[doc_offset : doc_offset + piece.length]
            )
            doc_offset += piece.length
        assert doc_offset == len(ids)


def test_preserves_order_across_shards_and_partitions_and_cuts_at_sentence_ends(
    spark, tokenizer_file, encode
):
    rows = [((i - 60) ** 9, generate_text(i, 9 * 2 ** (i % 7))) for i in range(120)]
    options = {"end_id": END, "capacity": 1024, "shard_bytes": 9000}
    packed_df = pack(corpus(spark, rows[::-1]), tokenizer_file, **options)
    assert_same_rows(
        pack(corpus(spark, rows).repartition(5), tokenizer_file, **options),
        to_tuples(packed_df),
    )

    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert_sequences_are_gapless(pieces, 1024)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 2
    assert get_token_ids(*pieces) == [
        token for _, text in rows for token in (*encode(text), END)
    ]
    assert {get_token_ids(piece)[-1] for piece in pieces} == {END, *encode(".")}


def test_packs_all_edge_case_rows(spark, tokenizer_file, encode):
    rows = [(None, "no id"), (1, None), (2, ""), (3, "a"), (3, "b"), (3, "b")]
    rows += [(4, "7" * 20_000), (5, generate_text(0, 200_000))]
    packed_df = pack(
        with_conflicting_columns(corpus(spark, rows[::-1])), tokenizer_file, end_id=END
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert assert_sequences_are_gapless(pieces, 4096) > 0.98
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        doc_id for doc_id, _ in rows
    ]
    assert get_token_ids(*pieces) == [
        token for _, text in rows for token in (*encode(text), END)
    ]
    assert pack(corpus(spark, []), tokenizer_file, end_id=END).isEmpty()


@pytest.mark.parametrize("doc_id", [None, 50])
def test_skewed_doc_id_is_spread_across_shards_even_with_duplicate_rows(
    spark, tokenizer_file, encode, doc_id
):
    rows = [(i, generate_text(i, 20)) for i in range(100)]
    rows += [(doc_id, generate_text(("crowd", i), 20)) for i in range(200)] + [
        (doc_id, generate_text("copy", 20))
    ] * 301
    options = {"end_id": END, "costs": CutCosts(10**6, 10**6), "shard_bytes": 6000}
    packed_df = pack(corpus(spark, rows), tokenizer_file, **options)
    assert_same_rows(
        pack(corpus(spark, rows[::-1]).repartition(5), tokenizer_file, **options),
        to_tuples(packed_df),
    )

    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert_sequences_are_gapless(pieces, 4096)
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100
    expected = Counter((source_id, *encode(text), END) for source_id, text in rows)
    assert (
        Counter((piece.doc_id, *get_token_ids(piece)) for piece in pieces) == expected
    )
    packed_ids = [-1 if piece.doc_id is None else piece.doc_id for piece in pieces]
    assert packed_ids == sorted(packed_ids)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(3)),
        (0, 0, 2, to_bytes(1, 70_000)),
        (1, 0, 4, to_bytes(4, 5, 6, 7)),
    ]
    pieces_df = corpus(
        spark,
        rows,
        "sequence_id bigint, offset bigint, length bigint, token_ids binary",
    )
    expected = [
        (0, 3, to_bytes(1, 70_000, 3, 9, 9, 9, 9, 9)),
        (1, 4, to_bytes(4, 5, 6, 7)),
    ]
    assert_same_rows(assemble_sequences(pieces_df, pad_id=9, capacity=8), expected)


def test_whitespace_preserving_tokenizer_round_trips_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [
        " \n",
        "",
        "Grüße  😀.\n" * 3,
        generate_text(1, 900),
        generate_text(2, 900),
    ]
    packed_df = pack(
        corpus(spark, enumerate(texts)),
        path,
        end_id=tokenizer.token_to_id("|"),
        capacity=1500,
    )
    parts = [
        tokenizer.decode(get_token_ids(piece))
        for piece in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    assert "".join(parts) == "|".join([*texts, ""]) and {
        part[-1] for part in parts
    } == {".", "|"}
