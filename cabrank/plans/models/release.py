"""Preview how model changes would affect a table before releasing them."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from cabrank.plans.models.build import Warehouse
from cabrank.plans.models.project import Model
from cabrank.sources.layout import Layout
from cabrank.workspace import Workspace, stored

log = logging.getLogger(__name__)

# Maximum size of the broadcast bitmap of changed keys, in 64-bit words, regardless of how many keys changed.
BITMAP_WORDS = 1 << 20


class ReleasePreview(NamedTuple):
    differences: DataFrame
    production_rows: int
    candidate_rows: int


def preview(
    production: Warehouse,
    changed: Sequence[Model],
    data_dir: str,
    name: str,
    key: Sequence[str],
) -> ReleasePreview:
    """Build model `name` with the `changed` models in a temporary schema and diff it against production.

    Production is not modified. The temporary schema is dropped afterwards, even if the build fails. Its tables are
    never read by partition, so they are written without partitioning or clustering to avoid a shuffle.
    """
    spark = production.spark
    models = production.models | {model.name: model for model in changed}
    unpartitioned_models = [
        replace(model, layout=Layout(compression=model.layout.compression))
        for model in models.values()
    ]
    candidate = Warehouse(spark, Workspace(spark).schema, unpartitioned_models)
    try:
        candidate.materialize_from(data_dir, name)
        old_df = production.read(name)
        new_df = candidate.read(name)
        result = ReleasePreview(
            stored(differences(old_df, new_df, key)), old_df.count(), new_df.count()
        )
    finally:
        spark.sql(f"DROP SCHEMA {candidate.schema} CASCADE")
    log.info(
        "%s has %d rows in production and would have %d",
        name,
        result.production_rows,
        result.candidate_rows,
    )
    return result


def differences(
    production: DataFrame, candidate: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per 'added', 'removed' or 'changed' `key`, with its `production` and `candidate` rows.

    `changed_columns` lists the common columns whose values differ. Comparisons are null-safe.
    """
    common_columns = [name for name in production.columns if name in candidate.columns]
    production, candidate = _drop_unchanged_keys(
        production, candidate, key, common_columns
    )
    old, new = col("production"), col("candidate")
    joined = production.select(struct("*").alias("production")).join(
        candidate.select(struct("*").alias("candidate")),
        [old[name].eqNullSafe(new[name]) for name in key],
        "full",
    )
    changed_columns = array_compact(
        array(
            *(when(~old[name].eqNullSafe(new[name]), name) for name in common_columns)
        )
    )
    return joined.select(
        *(coalesce(old[name], new[name]).alias(name) for name in key),
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old,
        new,
    ).filter("changed_columns IS DISTINCT FROM array()")


def _drop_unchanged_keys(
    production: DataFrame,
    candidate: DataFrame,
    key: Sequence[str],
    common_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Drop most keys whose rows match on `common_columns` from both inputs, shuffling only hashes.

    Each key is kept on both sides or on neither. An unchanged key that collides with a changed key in the bitmap
    is also kept; these false positives are removed later, when the values are compared.
    """
    if not all(
        _is_hash_comparable(production, candidate, name) for name in common_columns
    ):
        return production, candidate
    key_hash = xxhash64(*map(_quoted_column, key))
    row_hash = _hash_row(common_columns)
    old_hashes = production.select(key_hash.alias("key_hash"), row_hash.alias("old"))
    new_hashes = candidate.select(key_hash.alias("key_hash"), row_hash.alias("new"))
    mismatches = old_hashes.join(new_hashes, "key_hash", "full").filter(
        "old IS DISTINCT FROM new"
    )

    word, bit = _bitmap_position(col("key_hash"))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    bitmap = broadcast(
        stored(mismatches.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits")))
    )

    word, bit = _bitmap_position(key_hash)
    is_bit_set = (word == bitmap["_word"]) & (bit_get(bitmap["_bits"], bit) == 1)
    return production.join(bitmap, is_bit_set, "left_semi"), candidate.join(
        bitmap, is_bit_set, "left_semi"
    )


def _is_hash_comparable(production: DataFrame, candidate: DataFrame, name: str) -> bool:
    """Return whether a column can be compared by hash. Hashes capture neither data types nor nested nulls."""
    data_type = production.schema[name].dataType
    return (
        isinstance(data_type, AtomicType)
        and data_type == candidate.schema[name].dataType
    )


def _hash_row(column_names: Sequence[str]) -> Column:
    """Return two differently salted 64-bit row hashes. Spark's hash skips nulls, so null flags are hashed too."""
    columns = [_quoted_column(name) for name in column_names]
    return struct(
        *(xxhash64(lit(salt), *map(isnull, columns), *columns) for salt in (0, 1))
    )


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), key_hash.bitwiseAND(
        63
    ).cast("int")


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so that the name may contain dots."""
    return col(f"`{name.replace('`', '``')}`")
