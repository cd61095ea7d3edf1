"""Prefix-based stem matching, for inflected insults that are too many edits away from any known form."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, substring, when

STEM_LENGTHS = (4, 5, 6, 7)


def candidate_stems(column: str) -> Column:
    """Return an array of the candidate stems (prefixes) of each word in `column`."""
    return array_compact(
        array(
            *(
                when(F.length(column) >= n, substring(column, 1, n))
                for n in STEM_LENGTHS
            )
        )
    )


def find_stem_indices(words: pa.Array, stems: Sequence[str]) -> np.ndarray:
    """Return the index of the first stem that each word starts with, or `len(stems)` if none matches."""
    stem_array = pa.array(stems, words.type)
    indices = (
        pc.index_in(pc.utf8_slice_codeunits(words, 0, length), stem_array)
        for length in STEM_LENGTHS
    )
    return pc.min_element_wise(*indices).fill_null(len(stems)).to_numpy()
