"""Scheduled job that loads new green and yellow CSV files into the lake, the warehouse and the revenue mart.

A run records its input files first and its completion last. Every step in between overwrites the output of any
earlier attempt of the same run, so the next call resumes an interrupted run without losing or duplicating trips.
The pickup time is part of the trip key, so only the pickup months present in the new files are rebuilt.
"""

import logging
import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, localtimestamp

from cabrank.operators.csv_lines import valid_lines
from cabrank.plans.ingest.to_lake import LandingSource
from cabrank.plans.models import core
from cabrank.plans.models.staging import CAB_SERVICES, CabService
from cabrank.plans.warehouse.maintenance import delete_where
from cabrank.schemas import LOADED_AT, SOURCE_TABLES, to_ddl
from cabrank.sources import catalog
from cabrank.sources.datasets import create_small_df
from cabrank.sources.lake import MONTH_COLUMNS, Lake, Month
from cabrank.sources.layout import Layout, Partitioning
from cabrank.sources.storage import Storage
from cabrank.sources.tables import NULL_PARTITION, Table

log = logging.getLogger(__name__)

_FILE_SCHEMA = "load_run int, service string, file_path string"
_RUN_SCHEMA = "load_run int, service string, files bigint, lines_loaded bigint, lines_left_out bigint"


def list_delivered_months(spark: SparkSession, landing: str) -> list[Month]:
    """List the months that have a green or yellow landing directory, oldest first."""
    folders = Storage(spark).glob(
        f"{landing}/{{green,yellow}}/[0-9][0-9][0-9][0-9]/[0-9][0-9]"
    )
    return sorted({Month(*map(int, folder.split("/")[-2:])) for folder in folders})


class MonthlyLoad:
    """Maintains the job's tables in `schema`: per-service sources, facts, mart, and the `files` and `runs` logs.

    In the lake, each run writes to a `load_run=N` partition under each month. Files are identified by path.
    """

    def __init__(self, spark: SparkSession, landing: str, lake: str, schema: str):
        self.spark = spark
        self.landing = landing
        self.lake = lake
        catalog.create_schema(spark, schema)
        self.files = Table(spark, f"{schema}.load_files")
        self.runs = Table(spark, f"{schema}.load_runs")
        self.facts = Table(spark, f"{schema}.fact_trips", core.FACT_LAYOUT)
        self.mart = Table(spark, f"{schema}.dm_monthly_zone_revenue")
        self.sources = {}
        for service in CAB_SERVICES:
            layout = Layout(Partitioning("pickup_month", service.pickup_time, "month"))
            self.sources[service] = Table(spark, f"{schema}.{service.source}", layout)

    def apply(self, months: Sequence[Month], zones: DataFrame) -> None:
        """Resume any interrupted run, then load the unprocessed files for `months`."""
        self._create_tables(zones)
        last_started, last_completed = (
            table.read().agg(F.max("load_run")).first()[0] or 0
            for table in (self.files, self.runs)
        )
        if last_started > last_completed:
            for source in self.sources.values():
                delete_where(source, col("load_run") == last_started)
            self._run(last_started, zones)
        if new_files := self._new_files(months):
            self.files.append(
                self._one_file(
                    [(last_started + 1, *file) for file in new_files], _FILE_SCHEMA
                )
            )
            self._run(last_started + 1, zones)

    def _create_tables(self, zones: DataFrame) -> None:
        if self.mart.exists():
            return
        self.files.create_if_absent(create_small_df(self.spark, [], _FILE_SCHEMA))
        self.runs.create_if_absent(create_small_df(self.spark, [], _RUN_SCHEMA))
        for service, source in self.sources.items():
            source.create_if_absent(
                create_small_df(
                    self.spark,
                    [],
                    f"{to_ddl(SOURCE_TABLES[service.source])}, load_run int",
                )
            )
        self.facts.create_if_absent(self._facts_of([], zones))
        self.mart.create_if_absent(core.monthly_zone_revenue(self.facts.read()))

    def _landing(self, service: CabService) -> LandingSource:
        return LandingSource(self.spark, self.landing, service.label.lower())

    def _new_files(self, months: Sequence[Month]) -> list[tuple[str, str]]:
        """Return the service and path of each unprocessed file, without reading file contents."""
        landing_files = create_small_df(
            self.spark, [], "service string, file_path string"
        )
        for landing in map(self._landing, CAB_SERVICES):
            if folders := [
                landing.folder(month) for month in landing.delivered(months)
            ]:
                service_files = self.spark.read.load(
                    folders, "binaryFile", recursiveFileLookup=True
                )
                landing_files = landing_files.union(
                    service_files.select(lit(landing.service), "path")
                )
        return landing_files.join(
            self.files.read(), landing_files.columns, "left_anti"
        ).collect()

    def _run(self, run: int, zones: DataFrame) -> None:
        files = self.files.read().filter(col("load_run") == run).collect()
        run_records, pickup_months = [], set()
        for service in CAB_SERVICES:
            service_name = self._landing(service).service
            if paths := [
                file.file_path for file in files if file.service == service_name
            ]:
                trips, invalid_count = self._to_lake(service, paths, run)
                monthly_counts = self._to_source(service, trips)
                run_records.append(
                    (
                        run,
                        service_name,
                        len(paths),
                        sum(monthly_counts.values()),
                        invalid_count,
                    )
                )
                pickup_months.update(monthly_counts)

        self.facts.replace_partitions(
            pickup_months,
            self.facts.read().limit(0),
            self._facts_of(pickup_months, zones),
        )
        month = coalesce(
            col("revenue_month").cast("date").cast("string"), lit(NULL_PARTITION)
        )
        unchanged_df = self.mart.read().filter(~month.isin(*pickup_months))
        self.mart.replace(
            unchanged_df.union(
                core.monthly_zone_revenue(self.facts.read_partitions(pickup_months))
            )
        )
        self.runs.append(self._one_file(run_records, _RUN_SCHEMA))
        for record in run_records:
            log.info("run %d, %s: %d files, %d lines loaded, %d left out", *record)

    def _to_lake(
        self, service: CabService, paths: Sequence[str], run: int
    ) -> tuple[DataFrame, int]:
        """Write the files' valid lines to the lake. Return the rows read back and the invalid line count."""
        landing = self._landing(service)
        lake = Lake(self.spark, self.lake, landing.service)
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        trips, line_metrics = valid_lines(landing.lines_at(escaped_paths), lake.layout)
        trips = trips.withColumn("load_run", lit(run))
        writer = trips.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(lake.folder, "overwrite", [*MONTH_COLUMNS, "load_run"])
        written_df = (
            self.spark.read.schema(trips.schema)
            .parquet(lake.folder)
            .filter(col("load_run") == run)
        )
        return written_df.drop(*MONTH_COLUMNS), line_metrics.result()["invalid_lines"]

    def _to_source(self, service: CabService, trips: DataFrame) -> dict[str, int]:
        """Append trips, filling null passenger counts with 0, and return the row count per pickup month."""
        source = self.sources[service]
        monthly_counts = source.aggregate_by_partition(trips, count("*"))
        source.add_partitions(monthly_counts)
        source.append(
            trips.fillna(0, ["passenger_count"]).withColumn(LOADED_AT, localtimestamp())
        )
        return monthly_counts

    def _facts_of(self, pickup_months: Collection[str], zones: DataFrame) -> DataFrame:
        staged_dfs = (
            self.spark.sql(
                service.staging_sql("{trips}"),
                trips=source.read_partitions(pickup_months),
            )
            for service, source in self.sources.items()
        )
        return core.trip_facts(*staged_dfs, zones)

    def _one_file(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        """Build a single-partition DataFrame so that appending it is atomic."""
        return create_small_df(self.spark, rows, schema).coalesce(1)
