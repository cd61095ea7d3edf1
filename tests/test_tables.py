"""Tests for table layouts, maintenance operations, and recovery from interrupted writes."""

import datetime as dt
import shutil
from itertools import combinations, count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from cabrank.plans.warehouse import inventory, loading, maintenance, nesting, queries
from cabrank.plans.warehouse.evolution import EvolvingTable, TypeConflict
from cabrank.schemas import YELLOW_COLUMNS
from cabrank.session import scoped_settings
from cabrank.sources import catalog, tables
from cabrank.sources.csv_files import repartition_lines
from cabrank.sources.datasets import create_small_df
from cabrank.sources.external_csv import ExternalCsvTable
from cabrank.sources.layout import DEFAULT_LAYOUT, Layout, Partitioning
from cabrank.sources.parquet_files import write_parquet
from cabrank.sources.tables import NULL_PARTITION, Table
from tests.support.builders import (
    get_data_files,
    create_source_df,
    write_csv,
    yellow_line,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples

JANUARY, FEBRUARY, MARCH = (dt.datetime(2021, month, 14, 2, 30) for month in (1, 2, 3))
BY_MONTH = Partitioning("month", "at", "month")
SCHEMA = "at timestamp_ntz, zone int"
ROWS = [
    (JANUARY, 1),
    (JANUARY, 2),
    (JANUARY, None),
    (FEBRUARY, 1),
    (MARCH, 3),
    (None, 1),
    (None, 4),
]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stored(workspace, layout, rows=ROWS, name="trips"):
    table = Table(workspace.spark, workspace.table(name), layout)
    table.replace(create_small_df(workspace.spark, rows, SCHEMA))
    return table


def local(uri):
    return Path(uri.removeprefix("file:"))


@pytest.mark.parametrize(
    ("partitioning", "partition"),
    [
        (Partitioning("part", "at", "hour"), "2021-03-14T02"),
        (Partitioning("part", "at", "day"), "2021-03-14"),
        (Partitioning("part", "at", "year"), "2021-01-01"),
        (Partitioning("part", "zone", 10), "-10"),
    ],
)
def test_open_restores_table_layout(workspace, partitioning, partition):
    layout = Layout(partitioning, ("zone", "at"))
    name = stored(workspace, layout, [(MARCH, -3), (None, None)]).name
    table = Table.open(workspace.spark, name)
    assert table.layout == layout and set(table.partitions()) == {
        partition,
        NULL_PARTITION,
    }
    assert to_tuples(table.read_partitions([partition])) == [(MARCH, -3)]


def test_rejects_invalid_layouts():
    with pytest.raises(ValueError, match="at most 4"):
        Layout(cluster_by=tuple("abcde"))
    with pytest.raises(ValueError, match="step"):
        Partitioning("part", "at", "week")


def test_warns_when_partition_count_exceeds_limit(workspace, monkeypatch, caplog):
    monkeypatch.setattr(tables, "PARTITION_WARNING_LIMIT", 3)
    stored(workspace, Layout(BY_MONTH))
    assert "has 4 partitions" in caplog.text


@pytest.mark.parametrize(
    "layout",
    [Layout(BY_MONTH), Layout(BY_MONTH, ("zone",))],
    ids=["partitioned", "clustered"],
)
def test_skewed_partition_is_written_by_multiple_tasks(spark, workspace, layout):
    skewed_df = write_parquet(
        create_small_df(spark, [(JANUARY, 1)] * 40_000, SCHEMA),
        workspace.path("copies"),
        files=8,
    )
    table = Table(spark, workspace.table("trips"), layout)
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    ):
        table.replace(skewed_df)
    assert table.read().count() == 40_000 and len(get_data_files(table.scan())) > 1


def test_failed_replace_preserves_existing_table(spark, workspace):
    table = stored(workspace, Layout(BY_MONTH))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            table.read().withColumn("zone", raise_error("made up").cast("int"))
        )
    assert_same_rows(table.read(), ROWS)
    table.replace(table.read().filter("zone = 3"))
    assert_same_rows(table.read(), [(MARCH, 3)])
    assert catalog.list_tables(spark, workspace.schema) == ["trips"]


def test_delete_rewrites_only_affected_partitions(workspace):
    table = stored(workspace, Layout(BY_MONTH))
    march_files = get_data_files(table.scan().filter("zone = 3"))
    original_files = get_data_files(table.scan())
    assert maintenance.delete_where(table, col("zone") == 1) == 3
    assert maintenance.delete_where(table, col("zone") == 1) == 0
    assert original_files & get_data_files(table.scan()) == march_files
    assert set(local(workspace.root).rglob("*.parquet")) == set(
        map(local, get_data_files(table.scan()))
    )
    assert_same_rows(
        workspace.spark.read.parquet(workspace.path("warehouse/trips")),
        to_tuples(table.scan()),
    )

    table.append(create_small_df(workspace.spark, [(FEBRUARY, 9)], SCHEMA))
    assert_same_rows(
        table.read(), [row for row in ROWS if row[1] != 1] + [(FEBRUARY, 9)]
    )


@pytest.mark.parametrize(
    "layout", [DEFAULT_LAYOUT, Layout(BY_MONTH)], ids=["plain", "partitioned"]
)
def test_delete_is_atomic_when_interrupted_at_any_ddl_statement(
    spark, workspace, monkeypatch, layout
):
    original_sql = spark.sql
    retained_rows = {row for row in ROWS if row[1] != 1}
    for crash_at in count():
        table, ddl_counter = (
            stored(workspace, layout, name=f"trips_{crash_at}"),
            count(),
        )

        def crashing_sql(statement, ddl_counter=ddl_counter, crash_at=crash_at):
            if (
                statement.startswith(("ALTER", "DROP", "CREATE"))
                and next(ddl_counter) == crash_at
            ):
                raise SimulatedCrash
            return original_sql(statement)

        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", crashing_sql)
            try:
                maintenance.delete_where(table, col("zone") == 1)
                break
            except SimulatedCrash:
                pass
        if layout.partitioning:
            rows_before_recovery = to_tuples(spark.table(table.name).drop("month"))
            assert retained_rows <= set(rows_before_recovery)
        recovered_rows = to_tuples(Table.open(spark, table.name).read())
        assert len(recovered_rows) == len(set(recovered_rows)) and set(
            recovered_rows
        ) in (set(ROWS), retained_rows)
    assert crash_at >= 5


def test_interrupted_overwrite_recovers_missing_partition_on_next_access(
    spark, workspace, monkeypatch
):
    def delete_partition_and_crash(table, emptied):
        shutil.rmtree(local(workspace.path("warehouse/trips/month=2021-01-01")))
        raise SimulatedCrash

    table = stored(workspace, Layout(BY_MONTH))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_apply_rewrite", delete_partition_and_crash)
        maintenance.delete_where(table, col("zone") == 1)
    assert_same_rows(
        Table.open(spark, table.name).read(), [row for row in ROWS if row[1] != 1]
    )
    assert catalog.list_tables(spark, workspace.schema) == ["trips"]


def test_replace_partitions_rejects_rows_outside_target_partitions(workspace):
    table = stored(workspace, Layout(BY_MONTH))
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(["2021-01-01"], table.read())
    assert_same_rows(table.read(), ROWS)


def test_expire_partitions_drops_only_months_past_retention(workspace):
    table = stored(workspace, Layout(Partitioning("hour", "at", "hour")))
    retained_files = get_data_files(table.scan().filter("at IS NULL OR month(at) > 1"))
    assert maintenance.expire_partitions(table, dt.date(2022, 2, 28), 12) == [
        "2021-01-14T02"
    ]
    assert maintenance.expire_partitions(table, dt.date(2022, 2, 28), 12) == []
    assert get_data_files(table.scan()) == retained_files


def test_append_does_not_restore_rows_of_rewritten_then_expired_partition(
    spark, workspace
):
    table = stored(workspace, Layout(BY_MONTH))
    maintenance.delete_where(table, col("zone") == 1)
    maintenance.expire_partitions(table, FEBRUARY.date(), 0)
    table.append(create_small_df(spark, [(JANUARY, 9)], SCHEMA))
    assert to_tuples(table.read_partitions(["2021-01-01"])) == [(JANUARY, 9)]


@pytest.mark.parametrize(
    ("kind", "smallest"), [("int", -(2**31)), ("bigint", -(2**63))]
)
def test_range_partitioning_handles_integer_min_and_max(spark, kind, smallest):
    zones = [
        smallest,
        smallest + 1,
        smallest + 7,
        smallest + 8,
        -1,
        0,
        19,
        -smallest - 1,
    ]
    df = create_small_df(spark, [(zone,) for zone in [*zones, None]], f"zone {kind}")
    expected = [(zone, max(zone // 10 * 10, smallest)) for zone in zones]
    assert_same_rows(
        Layout(Partitioning("range", "zone", 10)).with_partition(df),
        [*expected, (None, None)],
    )


def test_open_rejects_table_with_unknown_layout(spark, workspace):
    spark.range(3).write.saveAsTable(workspace.table("foreign"))
    with pytest.raises(ValueError, match="layout is unknown"):
        Table.open(spark, workspace.table("foreign"))


def test_recluster_removes_overlaps_and_skips_sorted_partitions(spark, workspace):
    table = stored(
        workspace, Layout(BY_MONTH, ("zone",)), [(FEBRUARY, 1), (FEBRUARY, 9)]
    )
    february_files = get_data_files(table.scan())
    ranges = [(1, 5), (5, 9), (3, 3), (3, 3), (2, 8), (5, 5), (1, 5)]
    for zones in [*ranges, (None, None)]:
        table.append(
            create_small_df(
                spark, [(None, zone) for zone in reversed(zones)], SCHEMA
            ).coalesce(1)
        )
    rows = to_tuples(table.read())
    overlaps = sum(a[0] < b[1] and b[0] < a[1] for a, b in combinations(ranges, 2))
    assert (
        maintenance.clustering_report(table)
        .filter("month IS NULL")
        .first()
        .overlapping_files
        == overlaps
    )

    assert maintenance.recluster(table) == [NULL_PARTITION]
    assert maintenance.recluster(table) == []
    assert_same_rows(table.read(), rows)
    assert february_files <= get_data_files(table.scan())
    for file_uri in get_data_files(table.scan()):
        zones = pq.ParquetFile(local(file_uri)).read()["zone"].drop_null().to_pylist()
        assert zones == sorted(zones)


def test_recluster_preserves_all_fhv_rows(spark, any_data_dir):
    expected = """
        SELECT date_trunc('month', dropoff_datetime)::DATE AS dropoff_month, count(*) AS row_count,
               min(dispatching_base_num) AS min_base, max(dispatching_base_num) AS max_base,
               0::BIGINT AS overlapping_files
        FROM fhv_trips GROUP BY 1"""
    assert_matches_sql(
        queries.recluster_after_append(spark, any_data_dir).drop("file_count"),
        expected,
        any_data_dir,
    )


def test_partitioning_and_clustering_reduce_bytes_scanned(spark, tmp_path):
    # Generate one day per month for 24 months at a realistic volume; the Parquet footer would dominate smaller files.
    day_expr = (
        "timestampadd(MONTH, int(pmod(hash(id), 24)), TIMESTAMP_NTZ '2019-01-15')"
    )
    pickup_expr = f"timestampadd(SECOND, pmod(hash(id, 1), 86400), {day_expr}) AS tpep_pickup_datetime"
    trips_df = spark.range(720_000).selectExpr("1 + id % 2 AS vendorid", pickup_expr)
    trips_df.write.parquet(str(tmp_path / "yellow_trips.parquet"))
    scans = {
        (row.query_name, row.layout): row
        for row in queries.layout_bytes_scanned(spark, str(tmp_path)).collect()
    }
    june, vendor = (
        [
            scans[query_name, layout]
            for layout in ("plain", "partitioned", "partitioned_clustered")
        ]
        for query_name in ("june_vendors", "vendor_trip_count")
    )
    assert (
        len({scan.rows_matched for scan in june})
        == len({scan.rows_matched for scan in vendor})
        == 1
    )
    assert june[0].bytes_scanned == pytest.approx(june[0].file_bytes, rel=0.1)
    assert (
        june[1].bytes_scanned < june[0].bytes_scanned / 15
        and june[1].file_bytes < june[0].file_bytes / 15
    )
    assert (
        vendor[2].bytes_scanned
        < 0.75 * vendor[1].bytes_scanned
        < 0.75 * vendor[0].bytes_scanned
    )


def test_external_table_reads_declared_files_and_cannot_replace_managed_table(
    spark, workspace, tmp_path
):
    for year in (2019, 2020, 2021):
        write_csv(
            tmp_path / f"it's {year}/01/a.csv", [yellow_line(vendorid=year), "bad"]
        )
    external = ExternalCsvTable(spark, workspace.table("external"), YELLOW_COLUMNS)
    external.declare([str(tmp_path / "it's 2021")])
    external.declare([str(tmp_path / "it's 2019/*/*.csv"), str(tmp_path / "it's 2020")])
    assert_same_rows(
        spark.sql(f"SELECT vendorid FROM {external.name}"), [(2019,), (2020,)]
    )
    assert len(list(tmp_path.glob("*/01/a.csv"))) == 3
    assert (
        repartition_lines(spark.table(f"{external.name}_lines"), large_gzip=1).count()
        == 4
    )
    target = Table(spark, workspace.table("copy"))
    assert loading.copy_external_table(external, target) == {
        "valid_lines": 2,
        "invalid_lines": 2,
    }

    with pytest.raises(FileNotFoundError):
        external.declare([str(tmp_path / "mistyped")])
    with pytest.raises(ValueError, match="not an external table"):
        catalog.replace_external_table(
            spark,
            stored(workspace, DEFAULT_LAYOUT).name,
            [str(tmp_path)],
            YELLOW_COLUMNS,
        )


def test_table_listing_includes_empty_tables_and_excludes_views(spark, workspace):
    stored(workspace, DEFAULT_LAYOUT, [], "Empty")
    catalog.replace_view(spark, workspace.table("a_view"), "SELECT 1")
    spark.range(1).createOrReplaceTempView("a_temporary_view")
    assert to_tuples(inventory.table_listing(spark, workspace.schema)) == [
        ("empty", 2, 0)
    ]


def test_schema_evolution_allows_new_or_missing_columns_but_rejects_type_changes(
    spark, workspace
):
    table = EvolvingTable(
        spark, workspace.table("rides"), renames={"vendorId": "vendor_id"}
    )
    assert (
        table.offer(
            1, create_small_df(spark, [("1", 2)], "vendor_id string, seats int")
        )
        == []
    )
    initial_files = get_data_files(table.read())
    assert (
        table.offer(
            2, create_small_df(spark, [(77, "2")], "zone bigint, vendorId string")
        )
        == []
    )
    conflicts = table.offer(
        3, create_small_df(spark, [(3, "x")], "vendorId int, note string")
    )
    assert conflicts == [TypeConflict("vendor_id", "string", "int")]
    assert_same_rows(table.read(), [(1, "1", 2, None), (2, "2", None, 77)])
    assert initial_files < get_data_files(table.read())


def test_pagination_fills_pages_and_matches_unpaginated_result(spark, workspace):
    base_trip = {"tpep_pickup_datetime": MARCH, "pulocationid": 77}
    duplicate_trips = [base_trip | {"dolocationid": 5, "total_amount": 9.5}] * 150
    distinct_trips = [
        base_trip | {"dolocationid": i % 11 or None, "total_amount": -i / 2}
        for i in range(53)
    ]
    invalid_trips = [
        base_trip | {"pulocationid": 999},
        base_trip | {"pulocationid": None},
        {"pulocationid": 77},
    ]
    source_df = create_source_df(
        spark, "yellow_trips", *duplicate_trips, *distinct_trips, *invalid_trips
    )
    trips_df = write_parquet(source_df, workspace.path("trips"), files=8)
    zones_df = create_source_df(
        spark,
        "taxi_zones",
        {"locationid": 77, "borough": "North", "zone_name": "Docks"},
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pages_df = nesting.nest_in_pages(trips_df, zones_df, page_trips=20)
    expected = [
        (
            day,
            zone,
            offset // 20 + 1,
            borough,
            name,
            min(20, trip_count - offset),
            trips[offset : offset + 20],
        )
        for day, zone, borough, name, trip_count, trips in to_tuples(
            nesting.nest_by_day_and_zone(trips_df, zones_df)
        )
        for offset in range(0, trip_count, 20)
    ]
    assert len(expected) == 12
    assert_same_rows(pages_df, expected)
