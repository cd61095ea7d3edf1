"""Test warehouse model builds, data quality checks and incremental updates using synthetic trips."""

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from cabrank.operators.checks import DataQualityError
from cabrank.plans.models import core, incremental, queries, release
from cabrank.plans.models.build import Warehouse, raise_on_error
from cabrank.plans.models.monthly_load import MonthlyLoad
from cabrank.plans.models.project import QueryTest
from cabrank.plans.models.staging import YELLOW_CABS
from cabrank.plans.quality import audits
from cabrank.plans.warehouse.maintenance import delete_where
from cabrank.plans.warehouse.scan_costs import measure_scans
from cabrank.schemas import LOADED_SOURCES, ZONE_LOOKUP_COLUMNS, to_ddl
from cabrank.sources.datasets import create_small_df
from cabrank.sources.lake import Lake, Month
from cabrank.sources.tables import Table
from tests.support import odd_tables
from tests.support.builders import (
    NOON,
    at,
    get_data_files,
    create_source_df,
    write_csv,
    yellow_line,
)
from tests.support.compare import assert_same_rows, to_tuples

LAST_YEAR = dt.datetime(2020, 1, 1)


@pytest.fixture
def zones(spark):
    return create_small_df(spark, odd_tables.ZONES, to_ddl(ZONE_LOOKUP_COLUMNS))


def make_trip(vendor, load_offset_seconds, pickup=NOON, zone=77, total=10.0):
    return {
        "vendorid": vendor,
        "tpep_pickup_datetime": pickup,
        "pulocationid": zone,
        "dolocationid": 1,
        "total_amount": total,
        "record_loaded_at": at(load_offset_seconds),
    }


def test_select_returns_model_with_optional_ancestors(spark, workspace):
    warehouse = Warehouse(spark, workspace.schema)
    assert len(warehouse.select()) == 7
    assert [model.name for model in warehouse.select("fact_fhv_trips")] == [
        "fact_fhv_trips"
    ]
    with_ancestors = warehouse.select("fact_fhv_trips", ancestors=True)
    assert [model.name for model in with_ancestors] == [
        "stg_fhv_trips",
        "dim_zones",
        "fact_fhv_trips",
    ]
    with pytest.raises(ValueError, match="no such models"):
        warehouse.select("facts")


def test_error_severity_failure_skips_downstream_models(spark, workspace, odd_data_dir):
    warehouse = Warehouse(spark, workspace.schema)
    warehouse.attach_sources(odd_data_dir, [*LOADED_SOURCES, "taxi_zones"])
    results = warehouse.build(warehouse.select())
    assert [result.status for result in results] == [
        "error",
        "warn",
        "pass",
        "pass",
        "skipped",
        "pass",
        "skipped",
    ]
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables(workspace.schema)
    }
    assert (
        table_types["stg_green_trips"],
        table_types["fact_fhv_trips"],
        table_types.get("fact_trips"),
    ) == ("VIEW", "MANAGED", None)
    raise_on_error(results[1:])
    with pytest.raises(DataQualityError, match="stg_green_trips"):
        raise_on_error(results)


def test_load_zones_overwrites_table_only_when_file_is_valid(
    spark, workspace, tmp_path
):
    warehouse = Warehouse(spark, workspace.schema)
    warehouse.load_zones(
        write_csv(tmp_path / "old.csv", ["1,a,b,c"], ZONE_LOOKUP_COLUMNS)
    )
    warehouse.load_zones(
        write_csv(tmp_path / "new.csv", ['2,"","x, ""y"" ",'], ZONE_LOOKUP_COLUMNS)
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.load_zones(
            write_csv(tmp_path / "bad.csv", ["three,a,b,c"], ZONE_LOOKUP_COLUMNS)
        )
    assert to_tuples(warehouse.read("taxi_zones")) == [(2, "", 'x, "y" ', None)]


def test_amounts_are_cast_to_decimal_or_null(spark):
    amounts = [0.1, 1.0000000005, 1e29, float("nan")]
    trips_df = create_source_df(
        spark, "yellow_trips", *(make_trip(1, 0, total=amount) for amount in amounts)
    )
    staged_df = trips_df.selectExpr(*YELLOW_CABS.staged_columns()).select(
        "total_amount"
    )
    assert to_tuples(staged_df) == [
        (Decimal("0.1"),),
        (Decimal("1.000000001"),),
        (None,),
        (None,),
    ]


def test_staging_test_run_limits_each_view_to_100_rows(spark, any_data_dir):
    sample_df = queries.staging_test_run(spark, any_data_dir)
    sample_rows = to_tuples(sample_df)
    for view in (
        queries.stg_green_trips,
        queries.stg_yellow_trips,
        queries.stg_fhv_trips,
    ):
        full_counts = Counter(
            to_tuples(view(spark, any_data_dir).select(sample_df.columns[1:]))
        )
        sample_counts = Counter(
            row[1:] for row in sample_rows if row[0] == view.__name__
        )
        assert sample_counts <= full_counts and sample_counts.total() == min(
            100, full_counts.total()
        )


@pytest.mark.parametrize(
    "broadcast_limit",
    [incremental.MAX_BROADCAST_KEYS, 0],
    ids=["few_late", "many_late"],
)
def test_merge_inserts_updates_and_deletes_trips(
    spark, workspace, zones, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_KEYS", broadcast_limit)
    first_load = [
        make_trip(1, 1),
        make_trip(2, 1),
        make_trip(3, 1, zone=264),
        make_trip(4, 1, pickup=None),
        make_trip(5, 1, pickup=LAST_YEAR),
    ]
    second_load = [
        make_trip(1, 2, total=20.0),
        make_trip(2, 2, zone=264),
        make_trip(3, 2),
        make_trip(4, 2, pickup=None, total=30.0),
    ]
    sources = {
        "Green": create_source_df(spark, "green_trips"),
        "Yellow": create_source_df(spark, "yellow_trips", *first_load, *second_load),
    }
    table_name = workspace.table("facts")
    incremental.merge_trip_facts(sources, zones, table_name, until=at(1))
    assert_same_rows(
        spark.table(table_name).select("vendorid"), [(1,), (2,), (4,), (5,)]
    )
    unaffected_files = get_data_files(spark.table(table_name).filter("vendorid = 5"))

    incremental.merge_trip_facts(sources, zones, table_name)
    # Simulate a run interrupted before saving its high-water mark, so the same load is replayed.
    Table(spark, table_name).set_property(incremental.APPLIED_UNTIL, at(1).isoformat())
    incremental.merge_trip_facts(sources, zones, table_name)
    assert incremental.merge_trip_facts(sources, zones, table_name) == []
    assert_same_rows(
        spark.table(table_name).select("vendorid", "total_amount"),
        [(1, 20), (3, 10), (4, 30), (5, 10)],
    )
    assert unaffected_files <= get_data_files(spark.table(table_name))


def test_late_arriving_trip_is_appended_without_rewriting_partition(
    spark, workspace, zones
):
    yellow_df = create_source_df(
        spark, "yellow_trips", make_trip(1, 1), make_trip(2, 2)
    )
    sources = {"Green": create_source_df(spark, "green_trips"), "Yellow": yellow_df}
    table_name = workspace.table("facts")
    incremental.merge_trip_facts(sources, zones, table_name, until=at(1))
    initial_files = get_data_files(spark.table(table_name))
    assert incremental.merge_trip_facts(sources, zones, table_name) == []
    assert (
        initial_files < get_data_files(spark.table(table_name))
        and spark.table(table_name).count() == 2
    )


def test_fact_scan_prunes_partitions_and_query_tests_detect_stale_mart(
    spark, workspace, data_dir
):
    warehouse = Warehouse(spark, workspace.schema)
    warehouse.materialize_from(data_dir, "dm_monthly_zone_revenue")
    fact_table = warehouse.table("fact_trips")
    (june_scan,) = measure_scans(
        spark,
        [
            fact_table.read_days(
                "pickup_datetime", dt.date(2019, 6, 1), dt.date(2019, 6, 30)
            )
        ],
    )
    assert (
        june_scan.files_read == 1 < len(fact_table.partitions())
        and june_scan.rows_matched > 0
    )
    raise_on_error(warehouse.run_query_tests())

    delete_where(
        fact_table,
        expr("string(pickup_datetime) LIKE '2019-06%' AND service_type = 'Yellow'"),
    )
    results = warehouse.run_query_tests()
    assert results[0] == ("mart_matches_facts", "error", 1, "error")
    with pytest.raises(DataQualityError, match="mart_matches_facts"):
        raise_on_error(results)
    custom_test = QueryTest(
        "zones_kept",
        "SELECT locationid FROM {taxi_zones} EXCEPT SELECT locationid FROM {dim_zones}",
    )
    assert warehouse.run_query_tests([custom_test]) == [
        ("zones_kept", "error", 0, "pass")
    ]


def test_release_preview_leaves_production_unchanged_and_drops_temp_schema(
    spark, workspace, odd_data_dir
):
    production = Warehouse(spark, workspace.schema)
    production.materialize_from(odd_data_dir, "dim_zones")
    initial_files = get_data_files(production.read("dim_zones"))
    initial_schemas = spark.catalog.listDatabases()

    def build_modified_zones(zones_df):
        id_sql = "IF(locationid = 1, -1, locationid)"
        name_sql = "IF(locationid = 77, NULL, zone_name)"
        return core.zone_dimension(zones_df).withColumns(
            {"locationid": expr(id_sql), "zone_name": expr(name_sql)}
        )

    changed_models = [
        replace(production.models["dim_zones"], define=build_modified_zones)
    ]
    result = release.preview(
        production, changed_models, odd_data_dir, "dim_zones", ["locationid"]
    )
    expected = [
        (-1, "added", None),
        (1, "removed", None),
        (77, "changed", ["zone_name"]),
    ]
    assert_same_rows(result.differences.drop("production", "candidate"), expected)
    assert result.production_rows == result.candidate_rows == len(odd_tables.ZONES)
    assert (initial_files, initial_schemas) == (
        get_data_files(production.read("dim_zones")),
        spark.catalog.listDatabases(),
    )


@pytest.mark.parametrize("stopped_at", ["fact_trips", "load_runs"])
def test_interrupted_monthly_load_resumes_without_reprocessing_files(
    spark, workspace, zones, tmp_path, monkeypatch, stopped_at
):
    def write_landing_file(name, *trips):
        write_csv(
            tmp_path / "landing/yellow/2021" / name,
            [*(yellow_line(**trip) for trip in trips), "cut off"],
        )

    def interrupt_write(table, df, original_method=Table._in_column_order):
        if table.name.endswith(stopped_at):
            raise InterruptedError
        return original_method(table, df)

    load = MonthlyLoad(
        spark, str(tmp_path / "landing"), str(tmp_path / "lake"), workspace.schema
    )
    months = [Month(2021, 1), Month(2021, 2)]
    write_landing_file(
        "01/a.csv", make_trip(1, 0), make_trip(2, 0), make_trip(3, 0, pickup=LAST_YEAR)
    )
    load.apply(months, zones)
    write_landing_file("01/a.csv", make_trip(9, 0))
    write_landing_file(
        "01/[late] {b}.csv.gz", make_trip(1, 0, total=4.0), make_trip(4, 0, pickup=None)
    )
    write_landing_file("02/a.csv", make_trip(2, 0, zone=-5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_in_column_order", interrupt_write)
        load.apply(months, zones)
    load.apply([], zones)
    load.apply(months, zones)

    mart_df = load.mart.read().select(
        "revenue_month", "revenue_monthly_total_amount", "avg_monthly_passenger_count"
    )
    assert_same_rows(
        mart_df,
        [(LAST_YEAR, 10, 0.0), (dt.datetime(2021, 1, 1), 4, 0.0), (None, 10, 0.0)],
    )
    assert_same_rows(load.runs.read(), [(1, "yellow", 1, 3, 1), (2, "yellow", 2, 3, 2)])
    assert (
        spark.table(workspace.table("yellow_trips")).count()
        == Lake(spark, load.lake, "yellow").read().count()
        == 6
    )


def test_append_inserts_only_new_trips_and_is_idempotent(spark, workspace):
    rows = [
        make_trip(1, 1),
        make_trip(2, 1, pickup=None),
        make_trip(None, 1),
        make_trip(1, 2, total=1.0),
        make_trip(2, 2, pickup=None),
    ]
    source_df = create_source_df(
        spark, "yellow_trips", *rows, make_trip(3, 2, pickup=LAST_YEAR)
    )
    table_name = workspace.table("trips")
    assert incremental.append_new_trips(source_df, table_name, until=at(1)) == 2
    initial_files = get_data_files(spark.table(table_name))
    assert incremental.append_new_trips(source_df, table_name) == 1
    Table(spark, table_name).set_property(incremental.APPLIED_UNTIL, at(0).isoformat())
    assert incremental.append_new_trips(source_df, table_name) == 0
    assert_same_rows(
        spark.table(table_name).select("vendorid", "total_amount"),
        [(1, 10.0), (2, 10.0), (3, 10.0)],
    )
    assert initial_files < get_data_files(spark.table(table_name))


def test_source_is_stale_when_empty_or_older_than_max_age(spark):
    ages_seconds = {
        "on_the_limit": 6 * 3600,
        "just_over": 6 * 3600 + 1,
        "from_the_future": -3600,
    }
    sources = {
        name: create_source_df(spark, "yellow_trips", make_trip(1, -age))
        for name, age in ages_seconds.items()
    }
    report = audits.freshness(
        {**sources, "empty": create_source_df(spark, "yellow_trips")}, NOON
    )
    with pytest.raises(DataQualityError, match="stale sources: just_over, empty"):
        audits.raise_if_stale(report)
    audits.raise_if_stale(audits.freshness(sources, NOON, max_age_hours=7))


def test_failing_trips_are_counted_per_check(spark, zones, tmp_path):
    trips_df = create_source_df(
        spark,
        "yellow_trips",
        make_trip(1, 0),
        make_trip(None, 0, zone=999),
        make_trip(None, 0, total=-1.0),
    )
    custom_checks = {"refund": "total_amount < 0"}
    stored_df, failure_counts = audits.store_failing_trips(
        {"Yellow": trips_df}, zones, str(tmp_path / "out"), custom_checks
    )
    assert_same_rows(
        stored_df.select("failed_checks"),
        [("vendor_null,pickup_zone_unlisted",), ("vendor_null,refund",)],
    )
    assert +Counter(failure_counts) == {
        "vendor_null": 2,
        "pickup_zone_unlisted": 1,
        "refund": 1,
    }
