"""Tokenize each shard of the corpus within a single task and pack its tokens into sequences."""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)

from cabrank.llm.common.arrays import lengths_to_offsets
from cabrank.llm.common.batches import Columns, map_batches, iter_slices, text_or_empty
from cabrank.llm.common.words import NON_WHITESPACE, Words
from cabrank.llm.packing.cuts import CutCosts, find_optimal_cuts, find_candidate_cuts
from cabrank.llm.packing.shards import partition_into_shards
from cabrank.llm.packing.tokenizing import EncodedBatch, worker_encoder

SHARD_BYTES = 2 << 20
# Tokenization uses about 30 times as much memory as the input text.
SLICE_BYTES = 256 << 10
# Cuts are planned over roughly this many tokens at a time, regardless of shard size.
TOKENS_PER_PLAN = 1 << 22
SEQUENCE_IDS_PER_SHARD = 1 << 32

_SEGMENT_SCHEMA = "id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


class _TokenBatch(NamedTuple):
    """Consecutive documents from one shard: document ids and lengths, plus token ids and sentence-end flags."""

    shard: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray
    ends_sentence: np.ndarray


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 4096,
    costs: CutCosts = CutCosts(),
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack the documents, each followed by `end_id`, into sequences of at most `capacity` tokens.

    Each output row is a segment, the part of one document in one sequence: the document's integer id, `start` in
    the document, `length`, `doc_tokens`, `sequence_id`, `offset` in the sequence, and `token_ids` as little-endian
    32-bit integers. Sorting the segments by sequence and offset yields all documents in id order.
    Sequence ids are not contiguous across shards. The result is independent of the input partitioning.

    `tokenizer_file` is a `tokenizers` JSON file that only the driver needs to read. Null or empty text produces
    just `end_id`, and long text spans multiple sequences. Every row is packed: rows with a null id come first,
    and rows with duplicate ids are adjacent, sorted by text within each shard they occupy. Other columns are
    ignored, and empty input produces an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_batches = _tokenize_batches(
            batches, worker_encoder(tokenizer_broadcast.value).encode, end_id
        )
        return _pack_segments(_merge_token_batches(token_batches), capacity, costs)

    input_df = documents.select(
        col(id_column).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    packed_df = map_batches(
        partition_into_shards(input_df, shard_bytes).sortWithinPartitions(
            "shard", "id", "text"
        ),
        pack_partition,
        _SEGMENT_SCHEMA,
    )
    return packed_df.withColumnRenamed("id", id_column)


def assemble_sequences(
    segments_df: DataFrame, *, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate segments into one row per sequence: `sequence_id`, `n_tokens` and the padded `token_ids`.

    A sequence is padded to `capacity` unless its length is a power of two, which is already a valid batch shape.
    """
    sorted_segments = array_sort(collect_list(struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(
            sorted_segments, lit(b""), lambda acc, segment: concat(acc, segment)
        ).alias("token_ids"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    return sequences_df.withColumn(
        "token_ids",
        rpad("token_ids", 4 * padded_length, lit(pad_id.to_bytes(4, "little"))),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[Words], EncodedBatch],
    end_id: int,
) -> Iterator[_TokenBatch]:
    for batch in batches:
        shards, offsets, counts = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, offset, count in zip(
            shards.tolist(), offsets.tolist(), counts.tolist(), strict=True
        ):
            for texts in iter_slices(batch["text"].slice(offset, count), SLICE_BYTES):
                words = Words(texts, NON_WHITESPACE)
                token_ids, doc_offsets, word_ends = encode(words)
                is_sentence_end = np.zeros(len(token_ids) + 1, bool)
                is_sentence_end[word_ends[_ends_inner_sentence(words)]] = True
                yield _TokenBatch(
                    shard,
                    batch["id"].slice(offset, len(texts)),
                    np.diff(doc_offsets) + 1,
                    np.insert(token_ids, doc_offsets[1:], end_id),
                    np.insert(is_sentence_end[1:], doc_offsets[1:], False),
                )
                offset += len(texts)


def _ends_inner_sentence(words: Words) -> np.ndarray:
    """Flag words that end a sentence or line, except each text's last word, which stays attached to `end_id`."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte = data[words.ends - 1]
    prev_byte = data[np.maximum(words.ends - 2, words.starts)]
    is_sentence_end = np.isin(
        np.where(np.isin(last_byte, _CLOSING_PUNCTUATION), prev_byte, last_byte),
        _SENTENCE_TERMINATORS,
    )
    words_before_newlines = np.searchsorted(
        words.starts, np.flatnonzero(data == ord("\n"))
    )
    is_sentence_end[words_before_newlines[words_before_newlines > 0] - 1] = True
    is_sentence_end[words.bounds[1:][words.counts > 0] - 1] = False
    return is_sentence_end


def _merge_token_batches(batches: Iterable[_TokenBatch]) -> Iterator[_TokenBatch]:
    """Merge consecutive batches until the shard changes or they reach `TOKENS_PER_PLAN` tokens."""

    def concat_batches(buffer: list[_TokenBatch]) -> _TokenBatch:
        shards, doc_ids, *arrays = zip(*buffer, strict=True)
        return _TokenBatch(
            shards[0], pa.concat_arrays(doc_ids), *map(np.concatenate, arrays)
        )

    buffer: list[_TokenBatch] = []
    for batch in batches:
        if buffer and (
            batch.shard != buffer[0].shard
            or sum(len(buffered.ids) for buffered in buffer) >= TOKENS_PER_PLAN
        ):
            yield concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield concat_batches(buffer)


def _pack_segments(
    batches: Iterable[_TokenBatch], capacity: int, costs: CutCosts
) -> Iterator[Columns]:
    next_sequence_id = 0
    for batch in batches:
        next_sequence_id = max(next_sequence_id, batch.shard * SEQUENCE_IDS_PER_SHARD)
        doc_offsets = lengths_to_offsets(batch.lengths)
        sentence_ends = np.flatnonzero(batch.ends_sentence) + 1
        cuts = find_optimal_cuts(
            *find_candidate_cuts(doc_offsets, sentence_ends, capacity, costs), capacity
        )

        segment_offsets = np.union1d(doc_offsets, cuts)
        doc_indices = (
            np.searchsorted(doc_offsets, segment_offsets[:-1], side="right") - 1
        )
        sequence_indices = np.searchsorted(cuts, segment_offsets[:-1], side="right") - 1
        buffers = [
            None,
            pa.py_buffer((4 * segment_offsets).astype(np.int32)),
            pa.py_buffer(batch.ids.astype("<u4")),
        ]
        yield (
            batch.doc_ids.take(doc_indices),
            segment_offsets[:-1] - doc_offsets[doc_indices],
            np.diff(segment_offsets),
            batch.lengths[doc_indices],
            next_sequence_id + sequence_indices,
            segment_offsets[:-1] - cuts[sequence_indices],
            pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        )
        next_sequence_id += len(cuts) - 1
