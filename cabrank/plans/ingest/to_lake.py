"""Convert the monthly CSV files under `LANDING/SERVICE/YYYY/MM/` into typed Parquet.

All selected months of a service are read and written in a single Spark job rather than one job per month.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, regexp_extract

from cabrank.functions.trips import sum_to_cents
from cabrank.operators.csv_lines import all_lines, valid_lines
from cabrank.operators.sizing import estimate_task_count
from cabrank.schemas import CSV_LAYOUTS
from cabrank.sources.csv_files import read_lines, find_header_mismatches
from cabrank.sources.datasets import create_small_df
from cabrank.sources.lake import MONTH_COLUMNS, Lake, Month
from cabrank.sources.parquet_files import (
    repartition_by_month,
    get_file_sizes,
    write_parquet,
)
from cabrank.sources.retry import DEFAULT_RETRY, Retry
from cabrank.sources.storage import Storage

log = logging.getLogger(__name__)

ALL_MONTHS = range(1, 13)


def list_months(
    years: Iterable[int], months: Sequence[int] = ALL_MONTHS
) -> list[Month]:
    return sorted({Month(year, month) for year in years for month in months})


@dataclass(frozen=True)
class LandingSource:
    """The raw CSV files of one service in the landing zone."""

    spark: SparkSession
    root: str
    service: str

    def folder(self, month: Month) -> str:
        return f"{self.root}/{self.service}/{month.year:04d}/{month.month:02d}"

    def delivered(self, months: Sequence[Month]) -> list[Month]:
        """Return the subset of `months` that have files, and log a warning for the rest."""
        storage = Storage(self.spark)
        available = [
            month for month in months if storage.glob(f"{self.folder(month)}/[^_.]*")
        ]
        if missing := [
            f"{year}-{month:02d}"
            for year, month in months
            if (year, month) not in available
        ]:
            log.warning("no %s files for %s", self.service, ", ".join(missing))
        return available

    def lines(self, months: Sequence[Month]) -> DataFrame:
        """Read the data lines for `months`, with `file_year` and `file_month` extracted from the file path."""
        return self.lines_at([self.folder(month) for month in months])

    def lines_at(self, paths: Sequence[str]) -> DataFrame:
        """Read data lines as `lines` does, from files, directories or globs under the month directories."""
        path_pattern = rf".*/{re.escape(self.service)}/([0-9]{{4}})/([0-9]{{2}})/"
        return read_lines(self.spark, paths).select(
            regexp_extract("file_path", path_pattern, 1).cast("int").alias("file_year"),
            regexp_extract("file_path", path_pattern, 2)
            .cast("int")
            .alias("file_month"),
            "line_text",
        )


def convert_months(
    landing_root: str,
    lake: Lake,
    year: int,
    months: Sequence[int] = ALL_MONTHS,
    retry: Retry = DEFAULT_RETRY,
) -> dict[str, int]:
    """Overwrite month partitions in the lake with their valid CSV lines, as gzip-compressed Parquet.

    Months without source files are left unchanged. Returns the valid and invalid line counts.
    """
    landing = LandingSource(lake.spark, landing_root, lake.service)

    def convert() -> dict[str, int]:
        available_months = landing.delivered(list_months([year], months))
        if not available_months:
            return {"valid_lines": 0, "invalid_lines": 0}
        trips, line_metrics = valid_lines(landing.lines(available_months), lake.layout)
        lake.replace_months(trips, available_months, "gzip")
        return line_metrics.result()

    line_counts = retry.run(convert)
    log.info("converted %s %d: %s", lake.service, year, line_counts)
    return line_counts


def backfill_months(
    landing_root: str, lake: Lake, years: Sequence[int], files: int | None = 4
) -> list[Month]:
    """Backfill and return the incomplete months of `years`, writing up to `files` evenly sized files per month.

    `files=None` skips the shuffle, so the number of files and write tasks scales with the input.
    No rows are rejected: unparseable fields become null. Completed months are never
    rewritten, so an interrupted backfill is safe to rerun.
    """
    landing = LandingSource(lake.spark, landing_root, lake.service)
    lake.add_years(years)
    pending_months = landing.delivered(
        [month for month in list_months(years) if not lake.is_finished(month)]
    )
    if pending_months:
        trips, line_metrics = all_lines(landing.lines(pending_months), lake.layout)
        if files:
            trips = repartition_by_month(
                trips, *MONTH_COLUMNS, files, files * len(pending_months)
            )
        lake.replace_months(trips, pending_months, "snappy")
        log.info(
            "filled %d %s months: %s",
            len(pending_months),
            lake.service,
            line_metrics.result(),
        )
    return pending_months


def describe_months(lake: Lake, years: Sequence[int]) -> DataFrame:
    """Return the lake's status, row count, null pickup count and revenue for each calendar month of `years`."""
    months = list_months(years)
    statuses = create_small_df(
        lake.spark,
        [
            (lake.service, *month, "written" if lake.is_finished(month) else "missing")
            for month in months
        ],
        "service string, file_year int, file_month int, status string",
    )
    pickup_column = next(
        name for name in lake.layout if name.endswith("pickup_datetime")
    )
    monthly_stats = (
        lake.read()
        .filter(col("file_year").isin(*years))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(pickup_column)).alias("null_pickups"),
            sum_to_cents(
                "total_amount" if "total_amount" in lake.layout else lit(None)
            ).alias("total_amount"),
        )
    )
    summary = statuses.join(monthly_stats, list(MONTH_COLUMNS), "left").fillna(
        0, ["row_count", "null_pickups"]
    )
    return summary.select(
        *statuses.columns, "row_count", "null_pickups", "total_amount"
    )


def csv_to_parquet(
    spark: SparkSession,
    source_paths: Sequence[str],
    output: str,
    service: str = "fhvhv",
    files: int = 12,
    any_header: bool = False,
) -> DataFrame:
    """Convert CSV files to `files` evenly sized Parquet files in a new directory, and read the result back.

    Fields are mapped by position, and unparseable values become null. A header that doesn't match the
    service's columns fails the job before any write, or only logs a warning if `any_header` is set.
    """
    layout = CSV_LAYOUTS[service]
    mismatches = find_header_mismatches(spark, source_paths, layout).collect()
    for file_path, header in mismatches:
        log.warning(
            "expected the columns %s but the header of %s is %r",
            list(layout),
            file_path,
            header,
        )
    if mismatches and not any_header:
        raise ValueError(
            f"unexpected headers in {sorted(mismatch.file_path for mismatch in mismatches)}"
        )
    trips, line_metrics = all_lines(read_lines(spark, source_paths), layout)
    written_df = write_parquet(trips, output, files=files)
    sizes = get_file_sizes(spark, output)
    log.info(
        "wrote %d files of %.0f bytes on average to %s: %s",
        len(sizes),
        fmean(sizes),
        output,
        line_metrics.result(),
    )
    return written_df


def split_by_pickup_month(trips: DataFrame, output: str, files: int = 24) -> DataFrame:
    """Write trips to a new directory, `files` evenly sized files per pickup month partition, and read them back."""
    dated_df = trips.withColumns(
        {
            "pickup_year": F.year("pickup_datetime"),
            "pickup_month": F.month("pickup_datetime"),
        }
    )
    repartitioned_df = repartition_by_month(
        dated_df, "pickup_year", "pickup_month", files, estimate_task_count(trips)
    )
    repartitioned_df.write.parquet(output, partitionBy=["pickup_year", "pickup_month"])
    return trips.sparkSession.read.schema(dated_df.schema).parquet(output)
