"""Deduplicate rows by key, independently of input order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, max_by, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key ordered by `prefer`, breaking ties on all non-key columns (ascending, nulls last).

    Spark also applies the rank limit before the shuffle, so each input task shuffles at most one row per key,
    regardless of the number of duplicates.
    """
    tiebreakers = [asc_nulls_last(name) for name in df.columns if name not in keys]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*prefer, *tiebreakers))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the highest `version_col` per key. Uses an aggregation, so it also works on streams."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in `lookup_df`, using null-safe equality."""
    return _filter_by_keys(df, lookup_df, keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose join key does not exist in `lookup_df`, using null-safe equality."""
    return _filter_by_keys(df, lookup_df, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup_keys_df = lookup_df.select(
        *(col(key).alias(f"_known_{key}") for key in keys)
    )
    return df.join(
        lookup_keys_df, [col(key).eqNullSafe(col(f"_known_{key}")) for key in keys], how
    )
