"""Join trips to the zone lookup table, which is broadcast only if it is small enough."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cabrank.operators.sizing import broadcast_if_small


def filter_known_zones(zones_df: DataFrame) -> DataFrame:
    """Return zones whose borough is neither null nor `Unknown`."""
    return zones_df.filter(col("borough") != "Unknown")


def join_zone(
    df: DataFrame,
    zones_df: DataFrame,
    zone_id_col: str,
    attributes: Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Join to the zone lookup table on `zone_id_col` and add `attributes`, which are expressions over that table.

    The expressions are evaluated once per zone, not once per row.
    """
    lookup_df = zones_df.select(
        col("locationid").alias("_zone_id"),
        *(expr.alias(name) for name, expr in attributes.items())
    )
    return df.join(
        broadcast_if_small(lookup_df), col(zone_id_col) == col("_zone_id"), how
    ).drop("_zone_id")


def zone_columns(*names: str) -> dict[str, Column]:
    """Build `attributes` for `join_zone` that select the given zone columns unchanged."""
    return {name: col(name) for name in names}


def find_orphan_zone_rows(
    df: DataFrame, zones_df: DataFrame, zone_id_col: str
) -> DataFrame:
    """Return rows whose non-null zone ID is not in `zones_df`. Unlike `NOT IN`, this tolerates null lookup keys."""
    return join_zone(
        df.filter(col(zone_id_col).isNotNull()), zones_df, zone_id_col, {}, "left_anti"
    )
