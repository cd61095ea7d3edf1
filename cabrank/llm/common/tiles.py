"""Pairwise comparison within groups of any size, using bounded tiles to avoid materializing the pairs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cabrank.llm.common.batches import Columns, map_batches

RESULTS_PER_BATCH = 10_000

Tile = dict[str, np.ndarray]


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[Tile], Iterable[tuple]],
    schema: str,
    tile_load: int,
) -> DataFrame:
    """Compare each query row with every row in its group, covering each pair in exactly one call to `compare`.

    Each row needs non-null `group_cols`, an `id`, an `asks` flag that marks query rows, and two group totals:
    `asking_load` (query rows) and `total_load` (all rows), as row counts or weighted by size. The query rows and
    the whole group are each hashed into blocks of about `tile_load`, and each pair of blocks forms a tile that can
    run in any task. A small group is a single tile, and the cost of a huge group with few queries is linear in its size.

    `compare` receives the remaining columns, sorted by `id`. It should compare the query rows (`asks` is true)
    with the candidate rows (`answers` is true) and yield result rows.
    """
    grid_cols = ceil(col("total_load") / tile_load)
    grid_rows = ceil(col("asking_load") / tile_load)
    tile_col = pmod(xxhash64("id"), grid_cols)
    tile_row = pmod(xxhash64("id"), grid_rows)
    candidate_tiles = transform(
        sequence(lit(0), grid_rows - 1), lambda row_idx: row_idx * grid_cols + tile_col
    )
    query_tiles = sequence(tile_row * grid_cols, tile_row * grid_cols + grid_cols - 1)
    tiles = (
        df.filter(grid_rows > 0)
        .withColumn(
            "tile",
            explode(
                when(col("asks"), array_union(candidate_tiles, query_tiles)).otherwise(
                    candidate_tiles
                )
            ),
        )
        .withColumn("asks", col("asks") & (floor(col("tile") / grid_cols) == tile_row))
        .withColumn("answers", col("tile") % grid_cols == tile_col)
        .drop("asking_load", "total_load")
    )
    key = [*group_cols, "tile"]

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = chain.from_iterable(map(compare, _iter_tiles(batches, key)))
        while chunk := list(islice(results, RESULTS_PER_BATCH)):
            yield list(zip(*chunk, strict=True))

    return map_batches(
        tiles.repartition(*key).sortWithinPartitions(*key, "id"),
        compare_partition,
        schema,
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[Tile]:
    """Group sorted batches into one tile per key. A UDF call per tile would cost more than processing most tiles."""
    for _, keyed_parts in groupby(_split_batches_by_key(batches, key), itemgetter(0)):
        first, *rest = (part for _, part in keyed_parts)
        yield (
            {
                name: np.concatenate([part[name] for part in (first, *rest)])
                for name in first
            }
            if rest
            else first
        )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[list, Tile]]:
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        key_changed = np.any(
            [columns[name][1:] != columns[name][:-1] for name in key], axis=0
        )
        for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            yield [columns[name][start] for name in key], {
                name: values[start:end] for name, values in columns.items()
            }
