"""Filter and split sources by load: a batch of rows ingested together, with the same `record_loaded_at`."""

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabrank.functions.times import timestamp_ntz_lit
from cabrank.operators.conform import union_all
from cabrank.schemas import LOADED_AT


def filter_by_load_time(
    df: DataFrame, after: dt.datetime | None, until: dt.datetime | None
) -> DataFrame:
    """Return rows loaded between `after` (exclusive) and `until` (inclusive). None means unbounded."""
    if after is not None:
        df = df.filter(col(LOADED_AT) > timestamp_ntz_lit(after))
    if until is not None:
        df = df.filter(col(LOADED_AT) <= timestamp_ntz_lit(until))
    return df


def compute_load_cutoffs(
    num_runs: int, *source_dfs: DataFrame
) -> list[dt.datetime | None]:
    """Return the upper bounds of `num_runs` equal intervals of the load time range. The last is None (unbounded)."""
    load_times_df = union_all(df.select(LOADED_AT) for df in source_dfs)
    min_time, max_time = load_times_df.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first()
    if min_time is None:
        return [None]
    return [
        *(
            min_time + (max_time - min_time) * run / num_runs
            for run in range(1, num_runs)
        ),
        None,
    ]


def split_into_runs(df: DataFrame, num_runs: int) -> list[DataFrame]:
    """Split `df` by load time into one DataFrame per run, oldest first. A load never spans runs."""
    return [
        filter_by_load_time(df, after, until)
        for after, until in pairwise([None, *compute_load_cutoffs(num_runs, df)])
    ]
