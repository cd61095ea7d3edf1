"""Group near-duplicate texts into connected components.

1. Sketch every text in a single pass. Texts with identical shingle sets are linked to the first of them, which
   represents the group in later steps.
2. Pair each member of an LSH bucket with the bucket's hub (its smallest id). This star graph produces n - 1
   candidate pairs for n members. Verify the candidates against their full shingle sets.
3. Generate a few more candidates for each unmatched member (one outside its hub's largest component). Raise the
   limit until no candidates remain, so that no match within a bucket is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from cabrank.llm.common.batches import (
    Columns,
    map_batches,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)
from cabrank.llm.common.components import connected_components, with_component
from cabrank.llm.common.filters import exclude_ids
from cabrank.llm.minhash.sketches import (
    SKETCH_SCHEMA,
    Likeness,
    compute_shingle_sets,
    sketch,
)
from cabrank.llm.minhash.strays import (
    filter_linkable_members,
    select_hubs_with_unmatched,
    stray_stars,
)
from cabrank.operators.sizing import broadcast_if_small
from cabrank.workspace import Store, scratch_tables, stored

TILE_SIZE = 512
# Above this many tiles of unmatched members, prefiltering by shared shingle count is cheaper than comparing all pairs.
CROWD_TILES = 8
FIRST_STAR_SIZE = 8
STAR_GROWTH = 32


def group_near_duplicates(
    documents: DataFrame,
    likeness: Likeness = Likeness(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    tile_load: int = TILE_SIZE,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns one row per input row with its integer id, `n_shingles`, `component_id` (the smallest id in the component)
    and `kept` (whether the row has that id).

    Components reflect all matches between texts that share a bucket; bucket size is not capped. A text shorter than
    the shingle width counts as one shingle, and long texts are not truncated. Null or blank texts have no shingles
    and no matches. Rows with a null id also have no matches, get a null component and are kept. Rows that share an id
    are treated as one document with their combined matches, and each is returned. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = documents.select(
        col(id_column).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    with scratch_tables(documents.sparkSession) as store:
        sketched = with_computed_columns(
            texts, "text", partial(sketch, likeness=likeness), SKETCH_SCHEMA
        )
        sketches = store(
            sketched.drop("text").withColumn("row", monotonically_increasing_id())
        )
        valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
        exact_duplicates = store(_find_exact_duplicates(valid_sketches, store))
        deduplicated = valid_sketches.join(
            broadcast_if_small(exact_duplicates), "row", "left_anti"
        )

        members = store(_find_shared_buckets(deduplicated, store))
        candidate_ids = store(members.select("id").distinct())
        candidates = store(
            texts.join(broadcast_if_small(candidate_ids), "id", "semi").distinct()
        )
        bitmaps = store(
            deduplicated.join(broadcast_if_small(candidate_ids), "id", "semi").select(
                "row", "parity"
            )
        )
        hub_pairs = members.filter("id != hub").select(
            "id", col("hub").alias("partner")
        )
        edges = store(_verify_candidates(hub_pairs, candidates, likeness))
        components = connected_components(
            edges.union(exact_duplicates.select("id", "first.id")), store
        )
        components = _merge_components_via_unmatched(
            components, members, candidates, bitmaps, likeness, tile_load, store
        )
        return stored(
            with_component(sketches, components).select(
                col("id").alias(id_column),
                col("size").alias("n_shingles"),
                col("component").alias("component_id"),
                col("id").eqNullSafe(col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: Likeness = Likeness(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per component: the one with the smallest id, breaking ties by text.

    All rows with a null id are kept, as is one row for each id whose text has no words.
    """
    groups = group_near_duplicates(documents, likeness, id_column=id_column, text=text)
    id_counts = (
        groups.filter(col(id_column).isNotNull()).groupBy(id_column, "kept").count()
    )
    unique_rows = exclude_ids(
        documents, id_column, id_counts.filter("NOT kept OR count > 1")
    )
    tied_ids = stored(id_counts.filter("kept AND count > 1").select(id_column))
    if tied_ids.isEmpty():
        return unique_rows
    tied_rows = documents.join(
        broadcast_if_small(tied_ids),
        documents[id_column] == tied_ids[id_column],
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(asc_nulls_last(text))
    )
    first_rows = tied_rows.select(
        struct("*").alias("row"), row_number.alias("place")
    ).filter("place = 1")
    return unique_rows.union(first_rows.select("row.*"))


def _find_exact_duplicates(sketches: DataFrame, store: Store) -> DataFrame:
    """Return rows with the same shingle set as an earlier row, along with the `first` row that has that set."""
    rows = sketches.select("digest", "id", "row")
    groups = rows.groupBy("digest").agg(
        F.min(struct("id", "row")).alias("first"), count("*").alias("copies")
    )
    return rows.join(
        broadcast_if_small(store(groups.filter("copies > 1"))), "digest"
    ).filter("row != first.row")


def _find_shared_buckets(sketches: DataFrame, store: Store) -> DataFrame:
    """Return the members of buckets with multiple ids, deduplicated per `hub` (the bucket's smallest id).

    Near duplicates share most of their buckets, so there are far fewer hubs than buckets.
    """
    entries = sketches.select("id", "row", "size", explode("buckets").alias("bucket"))
    hubs = (
        entries.groupBy("bucket")
        .agg(F.min("id").alias("hub"), F.max("id").alias("last"))
        .filter("hub < last")
    )
    return entries.join(store(hubs.drop("last")), "bucket").drop("bucket").distinct()


def _merge_components_via_unmatched(
    components: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    bitmaps: DataFrame,
    likeness: Likeness,
    tile_load: int,
    store: Store,
) -> DataFrame:
    """Merge components until every unmatched member has been checked against all of its candidates."""
    pending = select_hubs_with_unmatched(members, components, store)
    is_skewed = col("asking_load") > CROWD_TILES * tile_load
    if not pending.filter(is_skewed).isEmpty():
        pruned = filter_linkable_members(
            pending.filter(is_skewed), texts, likeness, store
        ).unionByName(pending.filter(~is_skewed))
        members = store(pruned.select(members.columns))
        pending = select_hubs_with_unmatched(members, components, store)

    star_size = FIRST_STAR_SIZE
    while not (
        candidates := store(
            stray_stars(pending, bitmaps, likeness, star_size, tile_load)
        )
    ).isEmpty():
        node_ids = candidates.select(explode(array("id", "partner")).alias("id"))
        edges = store(
            _verify_candidates(
                candidates,
                texts.join(broadcast_if_small(node_ids), "id", "semi"),
                likeness,
            )
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges), store)
        remaining_hubs = candidates.filter("has_more").select("hub")
        if remaining_hubs.isEmpty():
            break
        members = store(members.join(broadcast_if_small(remaining_hubs), "hub", "semi"))
        pending = select_hubs_with_unmatched(members, components, store)
        star_size = star_size * STAR_GROWTH
    return components


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Return the (`id`, `partner`) pairs whose exact Jaccard similarity meets the threshold."""

    def iter_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_slices(column):
            yield from compute_shingle_sets(chunk, likeness.shingle_words)

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        total_size = len(left) + len(right)
        return likeness.allows(
            total_size,
            total_size - 2 * len(np.intersect1d(left, right, assume_unique=True)),
        )

    def filter_similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_match = list(
                map(
                    is_similar,
                    iter_shingle_sets(batch["text"]),
                    iter_shingle_sets(batch["partner_text"]),
                )
            )
            yield batch.select(["id", "partner"]).filter(is_match).columns

    pairs = candidates.select(
        greatest("id", "partner").alias("id"), least("id", "partner").alias("partner")
    )
    text_pairs = (
        pairs.distinct()
        .join(texts, "id")
        .join(texts.toDF("partner", "partner_text"), "partner")
    )
    return map_batches(text_pairs, filter_similar_pairs, "id bigint, partner bigint")
