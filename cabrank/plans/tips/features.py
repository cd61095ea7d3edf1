"""Feature table for the tip model and its summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from cabrank.schemas import TIP_FEATURES
from cabrank.sources.datasets import create_small_df

LABEL = "tip_amount"
NUMERIC_FEATURES = tuple(
    name for name, dtype in TIP_FEATURES.items() if dtype != "string"
)
CATEGORICAL_FEATURES = tuple(
    name for name, dtype in TIP_FEATURES.items() if dtype == "string"
)


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return expr(
        f"CASE WHEN abs(double({name})) < double('inf') THEN double({name}) END"
    )


def build_feature_table(trips: DataFrame) -> DataFrame:
    """Select the features and label for trips with a nonzero fare. Zones and payment codes are categorical."""
    features = (
        col(name).cast(dtype).alias(name) for name, dtype in TIP_FEATURES.items()
    )
    return trips.filter(col("fare_amount") != 0).select(*features, LABEL)


def filter_labelled(features: DataFrame) -> DataFrame:
    return features.filter(col(LABEL).isNotNull() & finite_or_null(LABEL).isNotNull())


def profile_features(
    df: DataFrame, numeric_columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute summary statistics per numeric column and row counts per category in a single scan."""
    null_value = lit(None).cast("double")
    empty_category = lit("")
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            (empty_category if name in numeric_columns else col(name)).alias(
                "category"
            ),
            (finite_or_null(name) if name in numeric_columns else null_value).alias(
                "value"
            ),
        )
        for name in (*numeric_columns, *CATEGORICAL_FEATURES)
    ]
    return (
        df.select(inline(array(*feature_structs)))
        .groupBy("feature", "category")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
        )
    )


def describe_features(df: DataFrame) -> DataFrame:
    """Return each feature's null count, plus min, max, mean and stddev if numeric or cardinality if categorical."""
    is_numeric = col("feature").isin(*NUMERIC_FEATURES)
    null_count = when(
        is_numeric | isnull("category"), col("row_count") - col("value_count")
    )
    feature_names_df = create_small_df(
        df.sparkSession, [(name,) for name in TIP_FEATURES], "feature string"
    )
    return (
        profile_features(df)
        .unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("min_value", "max_value", "mean_value", "stddev_value")
            ),
            when(~is_numeric, count("category")).alias("category_count"),
            coalesce(F.sum(null_count), lit(0)).alias("null_count"),
        )
    )
