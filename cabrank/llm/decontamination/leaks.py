"""Search a corpus for leaked benchmark items, one bounded block of items at a time, without shuffling the corpus."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from cabrank.llm.common.arrays import lengths_to_offsets
from cabrank.llm.common.batches import Columns, with_computed_columns
from cabrank.llm.common.filters import exclude_ids
from cabrank.llm.decontamination.index import (
    BenchmarkItem,
    ItemIndex,
    Matching,
    tokenize_words,
)
from cabrank.workspace import scratch_tables, stored

# A block's index uses about 300 bytes per word.
WORDS_PER_BLOCK = 250_000
MAX_COMMON_WORDS = 48
# Minimum number of items a word must appear in to count as common.
COMMON_WORD_MIN_ITEMS = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return one row for each document and each item of `benchmark` (`item_id`, `text`) that has leaked into it.

    The output has the document id, `item_id`, `similarity`, and the zero-based `first_word` and `last_word` of the
    matching shingles. Similarity is the fraction of the item's shingle weight found anywhere in the document.
    Each shingle is weighted by the inverse of the number of distinct items containing it, which downweights shared
    boilerplate. A copy that meets the threshold is always found, regardless of case, punctuation, or where words were
    substituted, deleted or inserted: each item is also indexed by windows narrow enough that one remains intact.

    A benchmark with more than `words_per_block` words is broadcast in blocks, with one corpus scan per block. These
    scans run eagerly and materialize their results, so each block's index is released before the next is built.

    Null and empty texts on either side never match, and long texts are not truncated. An item shorter than a
    shingle matches wherever all its words appear consecutively. Document rows are searched independently, so null
    and duplicate ids pass through; benchmark rows are deduplicated. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    corpus = documents.select(col(id_column).alias("id"), col(text).alias("text"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leak_type = f"struct<item_id: {id_type}, similarity: double, first_word: bigint, last_word: bigint>"

    def search_block(
        block: DataFrame, common_words: np.ndarray, is_only_block: bool
    ) -> DataFrame:
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            ItemIndex(_collect_items(block), common_words, matching)
        )

        def match_texts(texts: pa.Array) -> Columns:
            leaks_per_text = [[] for _ in range(len(texts))]
            for text_idx, leak in broadcast_index.value.leaks(texts):
                leaks_per_text[text_idx].append(leak)
            return [leaks_per_text]

        with_leaks = with_computed_columns(
            corpus, "text", match_texts, f"leaks array<{leak_type}>"
        )
        leaks = with_leaks.select(col("id").alias(id_column), inline("leaks"))
        if is_only_block:
            return leaks
        try:
            return stored(leaks)
        finally:
            broadcast_index.destroy(blocking=True)

    with scratch_tables(documents.sparkSession) as store:
        items = store(
            _add_shingle_weights(store(_hash_items(benchmark, matching.shingle_words)))
        )
        common_words = _find_common_words(items)
        num_blocks = max(
            1,
            math.ceil(
                (items.agg(F.sum(size("words"))).first()[0] or 0) / words_per_block
            ),
        )
        block_id = pmod(xxhash64("item_id", "words"), lit(num_blocks))
        block_results = (
            search_block(items.filter(block_id == i), common_words, num_blocks == 1)
            for i in range(num_blocks)
        )
        return reduce(lambda acc, df: acc.union(df), block_results)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the uncontaminated rows unchanged. A leak in one row drops all rows with the same id, including null."""
    leaks = find_leaks(documents, benchmark, matching, id_column=id_column, text=text)
    return exclude_ids(documents, id_column, leaks)


def _hash_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Hash the `words` and `shingles` of each distinct item, dropping items with no words."""

    def compute_hashes(texts: pa.Array) -> Columns:
        words = tokenize_words(texts)
        shingles, counts = words.shingles(shingle_words)
        return (
            pa.ListArray.from_arrays(words.bounds, words.hashes.view(np.int64)),
            pa.ListArray.from_arrays(
                lengths_to_offsets(counts), shingles.view(np.int64)
            ),
        )

    distinct_items = benchmark.select("item_id", "text").distinct()
    items = with_computed_columns(
        distinct_items,
        "text",
        compute_hashes,
        "words array<bigint>, shingles array<bigint>",
    )
    return items.filter(size("words") > 0).select(
        "item_id", "words", "shingles", xxhash64("words").alias("wording")
    )


def _add_shingle_weights(items: DataFrame) -> DataFrame:
    """Weight shingles by inverse item frequency over the whole benchmark, so weights don't depend on the block split."""
    item_shingles = items.select(
        "wording", explode("shingles").alias("shingle")
    ).distinct()
    weights = item_shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    weighted_shingles = array_sort(collect_list(struct("shingle", "weight")))
    item_weights = (
        item_shingles.join(weights, "shingle")
        .groupBy("wording")
        .agg(weighted_shingles.alias("weighted"))
    )
    return items.join(item_weights, "wording").select(
        "item_id", "words", "weighted.shingle", "weighted.weight"
    )


def _find_common_words(items: DataFrame) -> np.ndarray:
    words = (
        items.select("words")
        .distinct()
        .select(explode(array_distinct("words")).alias("word"))
    )
    counts = words.groupBy("word").count().filter(col("count") >= COMMON_WORD_MIN_ITEMS)
    top_words = counts.orderBy(desc("count"), "word").take(MAX_COMMON_WORDS)
    return np.array([row.word for row in top_words], np.int64).view(np.uint64)


def _collect_items(items: DataFrame) -> list[BenchmarkItem]:
    table = items.toArrow()
    arrays = (table[name].to_numpy() for name in ("words", "shingle", "weight"))
    return [
        BenchmarkItem(item_id, words.view(np.uint64), shingles.view(np.uint64), weights)
        for item_id, words, shingles, weights in zip(
            table["item_id"].to_pylist(), *arrays, strict=True
        )
    ]
