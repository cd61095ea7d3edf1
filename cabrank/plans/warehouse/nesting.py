"""Denormalize trips into rows per pickup day and zone, so downstream queries need no join or aggregation.

Only the grouping keys and nested fields are shuffled. Zone attributes are joined after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from cabrank.operators.conform import normalize_timestamp_names
from cabrank.operators.running import with_running_aggregate
from cabrank.operators.skew import repartition_by_range
from cabrank.operators.zones import join_zone, zone_columns
from cabrank.workspace import checkpoint_df

TRIPS_PER_PAGE = 10_000
NESTED_FIELDS = ("pickup_datetime", "dropoff_datetime", "dolocationid", "total_amount")

_ZONE_DAY_KEY = ("pickup_date", "pulocationid")


def nest_by_day_and_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per pickup day and zone, with the zone attributes and a sorted `trips` array.

    An array is a single value, so each group must fit in one task. For larger groups, use `nest_in_pages`.
    """
    return _nest(_select_zone_day_trips(trips), zones, _ZONE_DAY_KEY)


def nest_in_pages(
    trips: DataFrame, zones: DataFrame, page_trips: int = TRIPS_PER_PAGE
) -> DataFrame:
    """Nest trips by pickup day and zone in pages of at most `page_trips` trips, with `page_no` starting at 1.

    Trips are numbered in parallel across range partitions, so no single task processes an entire skewed group.
    Range boundaries are sampled; the checkpoint ensures both numbering passes use the same boundaries.
    """
    if page_trips < 1:
        raise ValueError("page_trips must be at least 1")
    partitioned_df = repartition_by_range(
        _select_zone_day_trips(trips), [*_ZONE_DAY_KEY, *NESTED_FIELDS]
    )
    numbered_df = with_running_aggregate(
        checkpoint_df(partitioned_df.withColumn("range", spark_partition_id())),
        "position",
        F.sum,
        lit(1).cast("bigint"),
        keys=_ZONE_DAY_KEY,
        block=col("range"),
        order=[asc_nulls_first(name) for name in NESTED_FIELDS],
    )
    paged_df = numbered_df.withColumn(
        "page_no", expr(f"(position - 1) DIV {page_trips} + 1")
    )
    return _nest(paged_df, zones, [*_ZONE_DAY_KEY, "page_no"])


def _select_zone_day_trips(trips: DataFrame) -> DataFrame:
    valid_df = normalize_timestamp_names(trips).filter(
        "pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL"
    )
    return valid_df.select(
        col("pickup_datetime").cast("date").alias("pickup_date"),
        "pulocationid",
        *NESTED_FIELDS,
    )


def _nest(trips: DataFrame, zones: DataFrame, keys: Sequence[str]) -> DataFrame:
    nested_df = trips.groupBy(*keys).agg(
        count("*").alias("trip_count"),
        sort_array(collect_list(struct(*NESTED_FIELDS))).alias("trips"),
    )
    enriched_df = join_zone(
        nested_df, zones, "pulocationid", zone_columns("borough", "zone_name"), "left"
    )
    return enriched_df.select(*keys, "borough", "zone_name", "trip_count", "trips")
