"""Cleaning rules for zero and null passenger counts, and an audit of their impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cabrank.operators.conform import union_with_label


def drop_zero_passengers(trips_df: DataFrame) -> DataFrame:
    """Drop trips with a passenger count of zero. Trips with a null count are kept."""
    return trips_df.filter(~col("passenger_count").eqNullSafe(0))


def fill_missing_passengers(trips_df: DataFrame) -> DataFrame:
    return trips_df.fillna({"passenger_count": 0})


def audit_passenger_rules(trips_df: DataFrame) -> DataFrame:
    """Return row, null and zero counts and the mean of `passenger_count`, for the raw data and after each rule.

    The trips are aggregated into a histogram once, and each rule is applied to the histogram.
    """
    passenger_count = col("passenger_count")
    trip_count = col("trips")
    histogram_df = trips_df.groupBy("passenger_count").agg(count("*").alias("trips"))
    metrics = [
        coalesce(F.sum(trip_count), lit(0)).alias("row_count"),
        coalesce(F.sum(when(passenger_count.isNull(), trip_count)), lit(0)).alias(
            "null_passengers"
        ),
        coalesce(F.sum(when(passenger_count == 0, trip_count)), lit(0)).alias(
            "zero_passengers"
        ),
        (
            F.sum(passenger_count * trip_count)
            / F.sum(when(passenger_count.isNotNull(), trip_count))
        ).alias("avg_passengers"),
    ]
    stages = {
        "raw": histogram_df,
        "drop_zero": drop_zero_passengers(histogram_df),
        "fill_null": fill_missing_passengers(histogram_df),
    }
    return union_with_label(
        {stage: df.agg(*metrics) for stage, df in stages.items()}, "stage"
    )
