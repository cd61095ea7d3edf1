"""Conform trips from multiple services to a common schema."""

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabrank.schemas import LOADED_AT


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as column `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def normalize_timestamp_names(trips_df: DataFrame) -> DataFrame:
    """Strip the meter system prefix (`lpep_`, `tpep_`) from the pickup and dropoff timestamp column names."""
    return trips_df.toDF(*(re.sub("^[lt]pep_", "", name) for name in trips_df.columns))


def conform_services(service_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the trip columns common to all services, in the first service's order, and add `service_type`."""
    renamed_dfs = {
        name: normalize_timestamp_names(df).drop(LOADED_AT)
        for name, df in service_dfs.items()
    }
    first_cols, *other_col_lists = (
        [name.lower() for name in df.columns] for df in renamed_dfs.values()
    )
    common_cols = [
        name
        for name in first_cols
        if all(name in columns for columns in other_col_lists)
    ]
    union_df = union_with_label(
        {name: df.select(*common_cols) for name, df in renamed_dfs.items()},
        "service_type",
    )
    return union_df.select(*common_cols, "service_type")
