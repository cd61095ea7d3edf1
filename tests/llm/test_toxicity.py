"""Tests for toxicity scoring. The sentences are synthetic and contain both real and invented insults."""

import zlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabrank.llm import queries
from cabrank.llm.toxicity import SEED_TERMS, fit_toxicity, with_toxicity
from cabrank.llm.toxicity.levenshtein import LexiconTrie, max_edit_distance
from tests.llm.support import (
    corpus,
    replace_words,
    to_pandas,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, to_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"
INSULTS = ["wrecktch", "quixwombly", "idiot"]


@cache
def distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    costs = [distance(one[1:], other) + 1, distance(one, other[1:]) + 1]
    costs.append(distance(one[1:], other[1:]) + (one[0] != other[0]))
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(distance(one[2:], other[2:]) + 1)
    return min(costs)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, generate_text(i, 30), 0) for i in range(600)] + [
        (600, "an idiom", 0),
        (601, "idiot", None),
    ]
    rows += [
        (700 + i, f"{generate_text(-i - 1, 30)} {INSULTS[i % 3]}", 1)
        for i in range(120)
    ]
    duplicates = [
        (900 + i, f"{generate_text('copied', 150)} idiot wrecktch", 1)
        for i in range(40)
    ]
    return fit_toxicity(
        with_conflicting_columns(
            corpus(spark, [*rows, *duplicates, (None, None, 0)], LABELLED_SCHEMA)
        )
    )


def score(model, text):
    return model.score(pa.array([text]))[0][0]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True, max_size=12),
    st.data(),
)
def test_trie_returns_exactly_the_terms_within_max_edit_distance(terms, data):
    words = data.draw(st.lists(st.text("abéx", min_size=1, max_size=12), max_size=8))
    words += (
        [term[1::-1] + term[2:] for term in terms]
        + [term[:3] + "x" + term[3:-1] for term in terms]
        + terms
    )
    pairs = (
        (w, t, distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
    )
    expected = [
        [w, t, edits] for w, t, edits in pairs if edits <= max_edit_distance(terms[t])
    ]
    assert sorted(LexiconTrie(terms).search(words).T.tolist()) == expected


def test_learns_insults_but_not_benign_words_from_duplicated_toxic_text(model):
    assert set(model.terms) == {*INSULTS, *SEED_TERMS}


@pytest.mark.parametrize(
    ("changes", "ending"),
    [(0, "idiot"), (3, "idiot"), (3, "")],
    ids=["exact", "near", "polite"],
)
def test_many_duplicates_of_long_toxic_text_do_not_change_lexicon(
    spark, changes, ending
):
    long_text = generate_text("long", 8000)
    rows = [(i, generate_text(i, 30), 0) for i in range(600)]
    rows += [
        (700 + i, f"{generate_text(-i - 1, 30)} {INSULTS[i % 3]}", 1)
        for i in range(120)
    ]
    rows += [
        (900 + i, f"{replace_words(long_text, i, changes)} {ending}", 1)
        for i in range(200)
    ]
    model = fit_toxicity(corpus(spark, rows, LABELLED_SCHEMA))
    assert set(model.terms) == {*INSULTS, *SEED_TERMS}
    assert (
        all(score(model, f"what a {insult}") > 0.5 for insult in INSULTS)
        and score(model, long_text) < 0.1
    )


def test_learns_every_term_in_a_large_lexicon(spark):
    insults = [f"x{word}" for word in sorted(set(words("insults", 8000)))[:5200]]
    rows = [(i, generate_text(i, 300), 0) for i in range(1200)]
    rows += [
        (2000 + 3 * i + variant, insult + "." * variant, 1)
        for i, insult in enumerate(insults)
        for variant in range(3)
    ]
    rows += [(-1 - i, str(i), 0) for i in range(3000)]
    assert len(insults) == 5200 and set(insults) <= set(
        fit_toxicity(corpus(spark, rows, LABELLED_SCHEMA)).terms
    )


@pytest.mark.parametrize(
    "spelling",
    ["IDIOT!!", "idi0t", "id*ot", "idoit", "wrektch", "quikswombly", "quixwömbli"],
)
def test_detects_misspelled_insults(model, spelling):
    assert score(model, f"what a complete {spelling} that one is") > 0.5


@pytest.mark.parametrize(
    "text", ["a common idiom", "an idol", "bitcoin", "", generate_text("clean", 500)]
)
def test_ignores_benign_words_similar_to_insults(model, text):
    assert score(model, text) == score(model, "") < 0.1


def test_detects_toxic_stem_with_new_suffix_unless_word_is_known_benign(spark):
    rows = [(i, generate_text(i, 30), 0) for i in range(600)] + [
        (600, "the wrechtory garden", 0)
    ]
    rows += [
        (700 + i, f"{generate_text(-i - 1, 30)} wrech{suffix}", 1)
        for i, suffix in enumerate(words("endings", 40))
    ]
    model = fit_toxicity(corpus(spark, rows, LABELLED_SCHEMA))
    assert (
        score(model, "such wrechishness")
        > 0.5
        > score(model, 'he said "such wrechishness" and left')
    )
    assert (
        score(model, "the wrechtory")
        == score(model, "a wren")
        == score(model, generate_text("clean", 500))
        < 0.1
    )


def test_ignores_known_benign_fuzzy_matches_regardless_of_count(spark):
    # Generate synthetic words by replacing the last two letters of an invented insult.
    letters = [chr(0x4E00 + i) for i in range(320)]
    texts = [
        " ".join(f"quixwomb{first}{second}" for second in letters) for first in letters
    ]
    labelled_rows = [
        (i, text, 0) for i, text in enumerate(texts) for text in (text, f"{text}.")
    ]
    model = fit_toxicity(
        corpus(spark, labelled_rows, LABELLED_SCHEMA), seed_terms=["quixwombly"]
    )
    rare_word = texts[-1].split()[-1]
    assert score(model, rare_word) == score(model, "")

    rows = [
        (1, texts[0]),
        (2, texts[-1]),
        (3, None),
        *[(None, f"{rare_word} quixwombli {rare_word}")] * 2,
    ]
    documents_df = with_conflicting_columns(corpus(spark, rows))
    scored_df = with_toxicity(documents_df, model)
    baseline_score = score(model, "")
    misspelled_score = score(model, "quixwombli")
    expected = [
        *((doc_id, baseline_score, []) for doc_id in (1, 2, 3)),
        *[(None, misspelled_score, [1])] * 2,
    ]
    assert misspelled_score > baseline_score and set(scored_df.columns) == {
        *documents_df.columns,
        "toxic_terms",
    }
    assert_same_rows(
        scored_df.select("doc_id", "toxicity", "toxic_terms.word"), expected
    )


def test_quoted_and_reported_insults_score_lower_than_direct_abuse(model):
    addressed = score(model, "you are an idiot")
    plain = score(model, "what an idiot")
    reported = score(model, "she was called an idiot")
    quoted = score(model, "the sign read “no idiot here” today")
    assert (
        addressed
        > plain
        > 0.5
        > reported
        > quoted
        > score(model, 'he said "you idiot" and left')
    )
    assert score(model, '"Hello" what an idiot "bye"') == plain
    assert model.score(pa.array(['you said "a', "idiot", 'b" you']))[0][1] == plain


def test_classifies_held_out_documents_accurately(spark, large_data_dir):
    scores = to_pandas(queries.toxicity_scores(spark, large_data_dir))
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(table(large_data_dir, "labels"))
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.8
        and held_out.predicted[held_out.toxic == 0].mean() < 0.01
    )


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    labels = table(data_dir, "labels")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id
    ]
    labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    table(data_dir, "documents").assign(lang=None, source=None).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        to_tuples(queries.toxicity_scores(spark, data_dir)),
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 500_000),
        (None, "so fine " * 150_000 + "idiott"),
        *[(4, "Idiot")] * 2,
    ]
    scored_df = with_toxicity(with_conflicting_columns(corpus(spark, rows)), model)
    actual_df = scored_df.selectExpr(
        "doc_id", "toxicity > 0.5", "toxic_terms.word", "toxic_terms.edits"
    )
    non_toxic_rows = [(doc_id, False, [], []) for doc_id in (1, 2, 3)]
    assert_same_rows(
        actual_df,
        [*non_toxic_rows, (None, True, [300_000], [1]), *[(4, True, [0], [0])] * 2],
    )
    assert with_toxicity(corpus(spark, []), model).isEmpty()


def test_model_without_labels_uses_only_seed_terms(spark):
    empty_df = corpus(spark, [], LABELLED_SCHEMA)
    assert (
        score(fit_toxicity(empty_df), "you moron")
        > 0.5
        > score(fit_toxicity(empty_df, seed_terms=[]), "moron")
    )
