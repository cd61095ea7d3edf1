"""Generate candidate pairs for unmatched members: those in a hub's buckets but outside its largest component.

Two members can be similar even if one of them is not similar to the hub. Each unmatched member is therefore compared
by parity bitmap with all other members of the hub's buckets, and paired with its nearest candidates.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, size, struct

from cabrank.llm.common.batches import Columns, with_computed_columns
from cabrank.llm.common.components import with_component
from cabrank.llm.common.tiles import Tile, compare_in_tiles
from cabrank.llm.minhash.sketches import (
    Likeness,
    fold_parity,
    parity_bitmap_length,
    compute_shingle_sets,
)
from cabrank.operators.sizing import broadcast_if_small
from cabrank.workspace import Store

# When sizing tiles, a text counts as one extra load unit per this many shingles.
SHINGLES_PER_LOAD_UNIT = 10_000


def select_hubs_with_unmatched(
    members: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return all members of hubs that have unmatched members.

    Adds each member's `component`, whether it is unmatched (`asks`), and the hub's `asking_load` and `total_load`.
    """
    labeled_members = with_component(members, components)
    load = F.sum(1 + floor(col("size") / SHINGLES_PER_LOAD_UNIT)).alias("load")
    component_loads = labeled_members.groupBy("hub", "component").agg(load)
    hub_loads = component_loads.groupBy("hub").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        (F.sum("load") - F.max("load")).alias("asking_load"),
        F.sum("load").alias("total_load"),
    )
    pending = labeled_members.join(
        broadcast_if_small(store(hub_loads.filter("asking_load > 0"))), "hub"
    )
    return pending.withColumn("asks", col("component") != col("largest")).drop(
        "largest"
    )


def filter_linkable_members(
    members: DataFrame, texts: DataFrame, likeness: Likeness, store: Store
) -> DataFrame:
    """Keep the members of skewed hubs that share enough shingles with other components in `members` to match.

    Common boilerplate can fill a bucket with unmatched members whose remaining content is unique, which rules out
    any match. Counting shared shingles prunes them without pairwise comparisons.
    """

    def compute_shingles(batch: pa.Array) -> Columns:
        return [
            [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch, likeness.shingle_words)
            ]
        ]

    member_texts = texts.join(
        broadcast_if_small(store(members.select("id", "component").distinct())), "id"
    )
    occurrences = with_computed_columns(
        member_texts, "text", compute_shingles, "shingles array<bigint>"
    ).select(
        "id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_shingles = occurrences.join(
        broadcast_if_small(store(shingle_flags.filter("is_shared"))), "shingle", "semi"
    )
    eligible = (
        shared_shingles.groupBy("id", "size")
        .count()
        .filter(f"100 * count >= {likeness.percent} * size")
    )
    return members.join(broadcast_if_small(store(eligible)), ["id", "size"], "semi")


def stray_stars(
    members: DataFrame,
    bitmaps: DataFrame,
    likeness: Likeness,
    star_size: int,
    tile_load: int,
) -> DataFrame:
    """Return up to `star_size` candidates per unmatched member and tile. `has_more` flags truncated results."""
    return compare_in_tiles(
        members.join(bitmaps, "row").drop("row"),
        ["hub"],
        partial(_find_nearest_candidates, likeness=likeness, star_size=star_size),
        "hub bigint, id bigint, partner bigint, has_more boolean",
        tile_load,
    )


def _find_nearest_candidates(
    tile: Tile, likeness: Likeness, star_size: int
) -> Iterator[tuple]:
    ids = tile["id"]
    sizes = tile["size"]
    components = tile["component"]

    @cache
    def fold_bitmaps(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Fold all bitmaps of at least `length` bytes to that length, and return them with each member's row index."""
        mask = np.array([len(bitmap) >= length for bitmap in tile["parity"]])
        return (
            np.array([fold_parity(bitmap, length) for bitmap in tile["parity"][mask]]),
            np.cumsum(mask) - 1,
        )

    for query in np.flatnonzero(tile["asks"]):
        total_sizes = sizes + sizes[query]
        is_similar_size = likeness.allows(total_sizes, abs(sizes - sizes[query]))
        candidates = np.flatnonzero(
            tile["answers"] & (components != components[query]) & is_similar_size
        )
        if not len(candidates):
            continue
        folded, rows = fold_bitmaps(
            parity_bitmap_length(int(min(sizes[query], sizes[candidates].min())))
        )
        distances = np.bitwise_count(
            folded[rows[candidates]] ^ folded[rows[query]]
        ).sum(axis=1, dtype=np.int64)
        may_match = likeness.allows(total_sizes[candidates], distances)
        nearest = candidates[may_match][
            np.argsort((distances / total_sizes[candidates])[may_match], kind="stable")
        ]
        for partner_id in ids[nearest[:star_size]]:
            yield tile["hub"][0], ids[query], partner_id, len(nearest) > star_size
