"""Train the network on a bounded sample of labelled texts, and run inference on every window of each text."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabrank.llm.common.arrays import segment_ids, concat_ranges
from cabrank.llm.common.batches import Columns, text_or_empty, with_computed_columns
from cabrank.llm.common.sampling import collect_sample, uniform
from cabrank.llm.common.words import to_utf8_buffer
from cabrank.llm.language.network import ByteNetwork, train
from cabrank.operators.sizing import broadcast_if_small
from cabrank.workspace import scratch_tables

UNDETERMINED = "und"
WINDOW_BYTES = 128
# These limits cap the training sample at 20 MB.
MAX_TRAINING_TEXTS = 20_000
WINDOWS_PER_TRAINING_TEXT = 8

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and probability, averaged over windows weighted by letter count."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, text_indices = split_into_windows(texts)
        letter_counts = (
            (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 128)
        ).sum(axis=1)
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            text_indices,
            self.network.probabilities(windows) * letter_counts[:, None],
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions, has_letter * scores.max(axis=1) / np.maximum(
            scores.sum(axis=1), 1e-9
        )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split lowercased texts into consecutive byte windows. Return the zero-padded windows and their text indices."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    starts = concat_ranges(offsets[:-1], window_counts, WINDOW_BYTES)
    text_indices = segment_ids(window_counts)
    windows = sliding_window_view(
        np.frombuffer(data + bytes(WINDOW_BYTES), np.uint8), WINDOW_BYTES
    )[starts]
    last_indices = np.cumsum(window_counts)[window_counts > 0] - 1
    windows[last_indices] *= (
        np.arange(WINDOW_BYTES)
        < (offsets[text_indices[last_indices] + 1] - starts[last_indices])[:, None]
    )
    return windows, text_indices


def fit_languages(
    labelled_texts: DataFrame,
    *,
    max_texts: int = MAX_TRAINING_TEXTS,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 1200,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train on a few windows from each of up to `max_texts` texts, sampled with an equal quota per language.

    `id_column` is used only for sampling. Rows with a null label or no letters are excluded; if none remain, the
    model always predicts `UNDETERMINED`.
    """
    df = labelled_texts.select(
        uniform(id_column, seed=seed), col(label).cast("string"), text_or_empty(text)
    )
    df = df.toDF("draw", "label", "text").filter("label IS NOT NULL")

    def sample_windows(texts: pa.Array) -> Columns:
        windows, text_indices = split_into_windows(texts)
        windows_by_text = np.split(
            windows, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        return [
            [
                group[:: math.ceil(len(group) / WINDOWS_PER_TRAINING_TEXT)].tobytes()
                for group in windows_by_text
            ]
        ]

    with scratch_tables(labelled_texts.sparkSession) as store:
        label_counts = store(df.groupBy("label").count())
        quota_per_label = max_texts / max(label_counts.count(), 1)
        sample_df = df.join(broadcast_if_small(label_counts), "label").withColumn(
            "draw", col("draw") * col("count")
        )
        sample_df = sample_df.filter(
            (col("draw") < quota_per_label) & col("text").rlike(_LETTER)
        )
        sample = collect_sample(
            with_computed_columns(
                sample_df, "text", sample_windows, "windows binary"
            ).drop("text"),
            max_texts,
        )

    languages, label_indices = np.unique(
        sample["label"].to_numpy(), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), widths, filters_per_width, rng)
    if len(languages) > 1:
        data, offsets = to_utf8_buffer(sample["windows"].combine_chunks())
        windows = np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES)
        train(
            network,
            windows,
            np.repeat(label_indices, np.diff(offsets) // WINDOW_BYTES),
            steps,
            rng,
        )
    return LanguageModel(tuple(languages), network)


def with_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted `language` and its probability, `language_score`, in a single scan with no shuffle.

    All windows are scored regardless of text length, and ties are broken alphabetically by language. Null text or
    text with no letters yields `und` with score 0. Rows are processed independently, so duplicates and nulls in other
    columns are preserved. Existing columns with these names are overwritten. Empty input yields an empty DataFrame.
    """
    return with_computed_columns(
        documents, text, model.predict, "language string, language_score double"
    )
