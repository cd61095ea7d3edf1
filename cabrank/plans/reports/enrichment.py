"""Jobs that apply a user's own rule or model to every trip."""

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from cabrank.functions.trips import base_code
from cabrank.operators.user_code import BatchModel, ColumnRule, score_batches
from cabrank.shipping import ship_package

DURATION_INPUTS = (
    "vendorid",
    "lpep_pickup_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
)


def with_base_ids(trips: DataFrame, rule: ColumnRule = base_code) -> DataFrame:
    """Dates and zones of for-hire trips, and a `base_id` that `rule` makes of the dispatching base.

    The default rule is a built-in expression. `user_code.python_rule` makes one of any Python function.
    """
    ship_package(trips.sparkSession)
    return trips.select(
        rule(col("dispatching_base_num")).alias("base_id"),
        col("pickup_datetime").cast("date").alias("pickup_date"),
        col("dropoff_datetime").cast("date").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
    )


def base_id_of(base_number: str | None) -> str | None:
    """The rule of `base_code` as plain Python, the form in which a user brings a rule of their own."""
    digits = re.fullmatch(". *([0-9]{1,18}) *", base_number or "", re.DOTALL)
    if not digits:
        return None
    number = int(digits[1])
    prefix = next(
        (letter for letter, divisor in (("s", 7), ("a", 3)) if number % divisor == 0),
        "e",
    )
    return f"{prefix}/{number:03x}"


def base_directory(trips: DataFrame, rule: ColumnRule) -> DataFrame:
    """For each id that `rule` makes of base numbers: its dispatched, affiliated and own trips, and its spellings.

    Trips are counted per pair of numbers first, so the rule runs once per pair rather than once per trip.
    """
    ship_package(trips.sparkSession)
    pairs = (
        trips.groupBy("dispatching_base_num", "affiliated_base_number")
        .count()
        .toDF("sender", "home", "trips")
    )
    ends = pairs.withColumns(
        {"sender_id": rule(col("sender")), "home_id": rule(col("home"))}
    ).selectExpr(
        """stack(2, sender_id, sender, trips, 0L, IF(sender_id = home_id, trips, 0L), home_id, home, 0L, trips, 0L)
           AS (base_id, spelling, dispatched, affiliated, own)"""
    )
    totals = (
        F.sum(role).alias(f"{role}_trips")
        for role in ("dispatched", "affiliated", "own")
    )
    return ends.groupBy("base_id").agg(
        *totals, count_distinct("spelling").alias("spellings")
    )


def make_constant_pace_model(minutes_per_mile: float) -> BatchModel:
    """A duration model for which every mile takes equally long."""

    def predict(trips: pd.DataFrame) -> pd.Series:
        return trips["trip_distance"] * minutes_per_mile

    return predict


def predict_durations(green_trips: DataFrame, model: BatchModel) -> DataFrame:
    """The model's inputs and its `predicted_duration` for every trip."""
    return score_batches(
        green_trips.select(*DURATION_INPUTS),
        model,
        DURATION_INPUTS,
        "predicted_duration",
    )
