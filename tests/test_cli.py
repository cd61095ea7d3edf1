"""End-to-end CLI tests, from synthetic CSV files to tables, models and streams."""

import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import cabrank
from cabrank.cli import main
from cabrank.plans.models.build import Warehouse
from cabrank.plans.models.equivalent_sql import FIRST_DELIVERED_YELLOW_TRIPS
from cabrank.plans.models.project import Model
from cabrank.plans.reports.equivalent_sql import BASE_DIRECTORY
from cabrank.schemas import ZONE_LOOKUP_COLUMNS
from cabrank.sources.csv_files import write_seed
from cabrank.sources.datasets import read_source, source_path
from cabrank.streaming import equivalent_sql
from cabrank.streaming.counts import key_count_table, vendor_total_table
from cabrank.streaming.queries import FIRST_RIDE_SCHEMA_ID
from cabrank.streaming.topics import open_topic
from tests.support.builders import NOON, StreamHarness, message, write_csv, yellow_line
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_tuples,
)

NO_ZONES = [
    Model("dim_zones", "table", ("taxi_zones",), lambda zones_df: zones_df.limit(0))
]


def run(command):
    return main(shlex.split(command))


@pytest.fixture
def landing(spark, tmp_path):
    lines = [
        yellow_line(vendorid=vendor, tpep_pickup_datetime=NOON, dolocationid=77)
        for vendor in (1, 2, 2)
    ]
    write_csv(tmp_path / "landing/yellow/2021/01/a.csv.gz", [*lines, "not a trip"])
    return tmp_path / "landing"


def test_csv_files_are_inspected_converted_and_appended_to_table(
    spark, workspace, landing, tmp_path
):
    table = workspace.table("trips")
    assert run(f"inspect-csv --landing {landing} --output {tmp_path}/report") == 0
    assert to_tuples(spark.read.parquet(f"{tmp_path}/report/file_report")) == [
        ("yellow/2021/01/a.csv.gz", 3, 1)
    ]
    month_args = "--service yellow --year 2021 --months 1 2"
    assert (
        run(f"convert-months --landing {landing} --lake {tmp_path}/lake {month_args}")
        == 0
    )
    assert run(f"append-trips --trips {tmp_path}/lake/yellow --table {table}") == 0
    assert_same_rows(
        spark.table(table).select("vendorid", "passenger_count"),
        [(1, 0), (2, 0), (2, 0)],
    )


def test_external_table_copy_supports_row_deletion_and_partition_expiry(
    spark, workspace, landing, capsys
):
    external_table = workspace.table("external")
    table = workspace.table("trips")
    assert (
        run(
            f"declare-external --table {external_table} --patterns {landing}/yellow --service yellow"
        )
        == 0
    )
    layout_args = "--partition-by tpep_pickup_datetime --cluster-by vendorid"
    assert (
        run(f"copy-table --source {external_table} --table {table} {layout_args}") == 0
    )
    assert run(f"list-partitions --table {table}") == 0
    assert "2021-01-01" in capsys.readouterr().out
    assert run(f"delete-rows --table {table} --where 'vendorid = 2'") == 0
    assert to_tuples(spark.table(table).select("vendorid")) == [(1,)]
    assert (
        run(
            f"expire-partitions --table {table} --retention-months 1 --today 2021-03-01"
        )
        == 0
    )
    assert spark.table(table).count() == 0


def test_published_rides_are_counted_across_two_runs(spark, landing, tmp_path):
    for _ in range(2):
        assert run(f"publish-rides --files {landing} --topic {tmp_path}/rides") == 0
        assert (
            run(
                f"stream --job counts --rides {tmp_path}/rides --output {tmp_path}/out --state {tmp_path}/job"
            )
            == 0
        )
    assert to_tuples(key_count_table(spark, f"{tmp_path}/out").read()) == [("77", 6)]


def test_stream_peaks_consumes_published_count_topics(
    spark, workspace, landing, tmp_path
):
    def build_job_args(name):
        return f"--output {tmp_path}/{name} --state {tmp_path}/{name}_job"

    assert (
        run(
            f"publish-rides --files {landing} --topic {tmp_path}/rides --now {NOON.isoformat()}"
        )
        == 0
    )
    assert (
        run(
            f"stream --job counts --rides {tmp_path}/rides --to-topic {build_job_args('keys')}"
        )
        == 0
    )
    assert (
        run(
            f"stream-windows --rides {tmp_path}/rides --to-topic {build_job_args('windows')}"
        )
        == 0
    )
    topic_args = f"--key-counts {tmp_path}/keys --window-counts {tmp_path}/windows"
    view = workspace.table("peaks")
    assert (
        run(f"stream-peaks {topic_args} --view {view} {build_job_args('peaks')}") == 0
    )
    assert to_tuples(spark.table(view)) == [("77", 3, 1, 3, 3, NOON)]


def test_rides_are_enriched_from_zone_history_and_joined_in_arrival_order(
    spark, tmp_path, capsys
):
    rides = StreamHarness(spark, tmp_path / "rides")
    pickups = StreamHarness(spark, tmp_path / "pickups")
    for offset, name in enumerate(["Docks", "Harbour"]):
        zones_csv = write_csv(
            tmp_path / f"{name}.csv", [f"77,North,{name},Boro"], ZONE_LOOKUP_COLUMNS
        )
        assert (
            run(
                f"edit-zones --zones-csv {zones_csv} --history {tmp_path}/zones --rides {rides.topic.path}"
            )
            == 0
        )
        rides.send([message(offset, "77", 0, tpep_dropoff_datetime=NOON)])
    pickups.send([message(5, None, 0, PULocationID=77, tpep_pickup_datetime=NOON)])
    args_by_command = {"stream-zone-history": f"--history {tmp_path}/zones"}
    args_by_command |= dict.fromkeys(
        ["stream-last-rides", "audit-join-grace"], f"--pickups {pickups.topic.path}"
    )
    for name, input_args in args_by_command.items():
        job_args = f"--output {tmp_path}/{name} --state {tmp_path}/{name}-job"
        assert run(f"{name} --rides {rides.topic.path} {input_args} {job_args}") == 0
    enriched_df = spark.read.parquet(f"{tmp_path}/stream-zone-history/batch-*")
    assert_same_rows(
        enriched_df.select("log_offset", "zone_name"), [(0, "Docks"), (1, "Harbour")]
    )
    assert (
        '"ride_offset":1'
        in open_topic(spark, f"{tmp_path}/stream-last-rides").read().first().payload
    )
    assert "|77|2|0|" in capsys.readouterr().out.replace(" ", "")


def test_new_files_are_loaded_month_by_month(spark, workspace, landing, tmp_path):
    zones_csv = write_csv(
        tmp_path / "zones.csv", ["77,North,Docks,Boro"], ZONE_LOOKUP_COLUMNS
    )
    command = f"load-months --landing {landing} --lake {tmp_path}/lake --zones-csv {zones_csv} --schema {workspace.schema}"
    assert run(f"{command} --months 2020-12") == run(command) == 0
    assert to_tuples(spark.table(workspace.table("load_runs"))) == [
        (1, "yellow", 1, 3, 1)
    ]


def test_accepts_custom_query_tests_models_and_rules(
    spark, workspace, odd_data_dir, tmp_path
):
    Warehouse(spark, workspace.schema).materialize_from(
        odd_data_dir, "dm_monthly_zone_revenue"
    )
    schema_args = f"--schema {workspace.schema}"
    failing_test = "'any=SELECT * FROM {dim_zones} WHERE locationid = 77'"
    assert [
        run(f"check-queries {schema_args} --{severity} {failing_test}")
        for severity in ("warn", "error")
    ] == [0, 1]

    changed_args = f"--changed {__name__}:NO_ZONES"
    assert (
        run(
            f"preview-release --data {odd_data_dir} {schema_args} {changed_args} --output {tmp_path}/diff"
        )
        == 0
    )
    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/diff").select("change_type").distinct()
    ) == [("removed",)]

    rule = "cabrank.plans.reports.enrichment:base_id_of"
    assert (
        run(
            f"base-directory --data {odd_data_dir} --rule {rule} --output {tmp_path}/bases"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/bases"), BASE_DIRECTORY, odd_data_dir
    )


def test_count_job_reports_skipped_messages(spark, tmp_path, capsys):
    harness = StreamHarness(spark, tmp_path)
    harness.send([message(1, "77", 0), message(2, None, 0), (3, 0, "77", NOON, None)])
    assert (
        run(
            f"stream --job counts --rides {tmp_path}/topic --output {harness.output} --state {tmp_path}/job"
        )
        == 0
    )
    assert "skipped 2 messages" in capsys.readouterr().out


def test_only_error_severity_failures_set_nonzero_exit_code(
    spark, workspace, odd_data_dir, tmp_path
):
    write_seed(read_source(spark, odd_data_dir, "taxi_zones"), f"{tmp_path}/zones")
    build_command = f"build-models --data {odd_data_dir} --zones-csv {tmp_path}/zones --schema {workspace.schema}"
    assert run(f"{build_command} --select stg_yellow_trips") == 0
    assert run(f"{build_command} --select fact_trips --ancestors") == 1
    assert (
        run(f"check-models --schema {workspace.schema} --select stg_green_trips") == 1
    )
    assert run(f"check-freshness --data {odd_data_dir} --now 2021-08-05T12:00") == 0
    assert run(f"check-freshness --data {odd_data_dir} --now 2021-08-05T12:01") == 1


def test_csv_preview_shows_malformed_lines(landing, capsys):
    assert run(f"preview-csv --files {landing}") == 0
    stdout = capsys.readouterr().out
    assert "congestion_surcharge" in stdout and "not a trip" in stdout


def test_custom_check_expression_can_contain_equals_sign(spark, odd_data_dir, tmp_path):
    assert (
        run(
            f"check-trips --data {odd_data_dir} --output {tmp_path}/failing --custom 'second=vendorid = 2'"
        )
        == 0
    )
    expected_sql = """
        SELECT vendorid FROM (SELECT vendorid FROM green_trips UNION ALL SELECT vendorid FROM yellow_trips)
        WHERE vendorid = 2"""
    flagged_df = spark.read.parquet(f"{tmp_path}/failing").filter(
        "failed_checks LIKE '%second'"
    )
    assert_matches_sql(flagged_df.select("vendorid"), expected_sql, odd_data_dir)


def test_trained_model_is_evaluated_explained_and_served(
    spark, odd_data_dir, tmp_path, capsys
):
    model_args = f"--models {tmp_path}/models"
    trip_args = f"--trips {source_path(odd_data_dir, 'yellow_trips')} {model_args}"
    request_args = (
        f"--requests {source_path(odd_data_dir, 'tip_requests')} {model_args}"
    )
    assert run(f"train-tips {trip_args}") == run(f"evaluate-tips {trip_args}") == 0
    assert "r2_score" in capsys.readouterr().out
    assert run(f"explain-tips {trip_args} --top 2 --output {tmp_path}/explained") == 0
    assert {
        len(row.top_features)
        for row in spark.read.parquet(f"{tmp_path}/explained").collect()
    } == {2}
    assert run(f"score-tips {request_args} --output {tmp_path}/scored") == 0
    assert (
        run(
            f"stream-tips {request_args} --output {tmp_path}/answers --state {tmp_path}/job"
        )
        == 0
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/answers/batch-*").drop(
        "model_version"
    )
    assert_same_rows(
        predictions_df, to_tuples(spark.read.parquet(f"{tmp_path}/scored"))
    )


def test_streaming_sql_and_zone_lookup_run_on_ride_topic(spark, odd_data_dir, tmp_path):
    rides_path, zones_path = (
        source_path(odd_data_dir, name) for name in ("ride_messages", "taxi_zones")
    )
    sql_template = (
        "SELECT dolocationid, count(*) AS rides FROM {} GROUP BY dolocationid"
    )
    job_args = (
        f"--rides {rides_path} --output {tmp_path}/counts --state {tmp_path}/sql_job"
    )
    assert (
        run(f"stream-sql --statement '{sql_template.format('ride_stream')}' {job_args}")
        == 0
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts/batch-*")
    assert_matches_sql(
        counts_df,
        sql_template.format(f"({equivalent_sql.DECODED_RIDES})"),
        odd_data_dir,
    )
    assert (
        run(
            f"stream-zones --rides {rides_path} --zones {zones_path} --output {tmp_path}/zoned --state {tmp_path}/job"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/zoned"),
        equivalent_sql.ZONED_RIDES,
        odd_data_dir,
    )


def test_avro_vendor_totals_match_source_trips(spark, data_dir, tmp_path):
    trips_path, schemas_path = (
        source_path(data_dir, name) for name in ("yellow_trips", "ride_schemas")
    )
    assert (
        run(
            f"publish-short-rides --trips {trips_path} --topic {tmp_path}/rides --schema-id {FIRST_RIDE_SCHEMA_ID}"
        )
        == 0
    )
    job_args = f"--output {tmp_path}/totals --state {tmp_path}/job"
    assert (
        run(
            f"stream-vendor-totals --rides {tmp_path}/rides --schemas {schemas_path} {job_args}"
        )
        == 0
    )
    expected_sql = """
        SELECT vendorid::VARCHAR AS vendor_id, count(*) AS ride_count,
               sum(greatest(passenger_count, 0))::BIGINT AS passengers, sum(trip_distance) AS miles
        FROM yellow_trips WHERE vendorid + passenger_count + trip_distance IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        vendor_total_table(spark, f"{tmp_path}/totals").read(), expected_sql, data_dir
    )


def test_published_pickups_are_profiled_for_lateness(
    spark, odd_data_dir, tmp_path, capsys
):
    assert (
        run(
            f"publish-pickups --trips {source_path(odd_data_dir, 'yellow_trips')} --topic {tmp_path}/pickups"
        )
        == 0
    )
    expected_count = run_sql(equivalent_sql.PUBLISHED_PICKUPS, odd_data_dir).num_rows
    assert open_topic(spark, f"{tmp_path}/pickups").read().count() == expected_count
    assert run(f"profile-lateness --topic {tmp_path}/pickups --grace 7") == 0
    assert f"|7|{expected_count}|" in capsys.readouterr().out.replace(" ", "")


def test_table_and_load_progress_persist_across_processes(
    spark, odd_data_dir, tmp_path
):
    env = {**os.environ, "PYTHONPATH": str(Path(cabrank.__file__).parents[1])}
    command = f"-m cabrank --master local[2] append-new-trips --data {odd_data_dir} --table trips"
    for cutoff_args in ("--until 2020-06-01T00:00", ""):
        argv = [sys.executable, *shlex.split(f"{command} {cutoff_args}")]
        subprocess.run(argv, cwd=tmp_path, env=env, check=True, timeout=300)
    stored_df = spark.read.parquet(f"{tmp_path}/spark-warehouse/trips").drop(
        "pickup_month"
    )
    assert_matches_sql(stored_df, FIRST_DELIVERED_YELLOW_TRIPS, odd_data_dir)
