"""Test ingestion from files on disk. Both the valid and the malformed CSV lines are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from cabrank.plans.ingest import inspection, queries, to_lake
from cabrank.plans.reports import revenue
from cabrank.schemas import FHVHV_SHORT_COLUMNS
from cabrank.session import scoped_settings
from cabrank.sources.csv_files import (
    read_lines,
    read_numbered_lines,
    find_header_mismatches,
)
from cabrank.sources.datasets import read_source, create_small_df, source_path
from cabrank.sources.lake import Lake, Month
from cabrank.sources.parquet_files import write_parquet
from tests.support.builders import (
    NOON,
    get_data_files,
    create_source_df,
    write_csv,
    yellow_line,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples

ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"


def make_trip_lines(*vendors):
    return [
        yellow_line(vendorid=vendor, dolocationid=vendor, passenger_count=vendor)
        for vendor in vendors
    ]


def test_reconverting_months_overwrites_only_their_partitions(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lake = Lake(spark, str(tmp_path / "lake"), "yellow")
    for month in (1, 2, 3):
        write_csv(
            landing_dir / f"yellow/2021/0{month}/a.csv.gz", make_trip_lines(month)
        )
    to_lake.convert_months(str(landing_dir), lake, 2021)
    january_files = get_data_files(lake.read().filter("file_month = 1"))

    write_csv(landing_dir / "yellow/2021/01/a.csv.gz", make_trip_lines(10))
    write_csv(landing_dir / "yellow/2021/02/a.csv.gz", make_trip_lines(20))
    write_csv(landing_dir / "yellow/2021/03/a.csv.gz", ["nothing valid"])
    assert to_lake.convert_months(str(landing_dir), lake, 2021, [2, 3]) == {
        "valid_lines": 1,
        "invalid_lines": 1,
    }
    assert_same_rows(lake.read().select("file_month", "vendorid"), [(1, 1), (2, 20)])
    assert get_data_files(lake.read().filter("file_month = 1")) == january_files
    assert all(name.endswith(".gz.parquet") for name in get_data_files(lake.read()))


def test_backfill_restart_reprocesses_only_incomplete_months(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    lake = Lake(spark, str(tmp_path / "lake"), "yellow")
    for month in (1, 2):
        write_csv(
            landing_dir / f"yellow/2020/0{month}/a.csv", make_trip_lines(month) * 40
        )
    to_lake.backfill_months(str(landing_dir), lake, [2020])
    # Simulate an interrupted February commit, which leaves data files without a _SUCCESS marker.
    (tmp_path / "lake/yellow/file_year=2020/file_month=2/_SUCCESS").unlink()
    write_csv(landing_dir / "yellow/2020/01/a.csv", make_trip_lines(9))

    assert to_lake.backfill_months(str(landing_dir), lake, [2020]) == [Month(2020, 2)]
    rows_per_file_df = (
        lake.read().groupBy("_metadata.file_path", "vendorid").count().drop("file_path")
    )
    assert_same_rows(rows_per_file_df, [(1, 10), (2, 10)] * 4)


def test_csv_to_parquet_validates_header_and_never_overwrites(spark, tmp_path):
    csv_path = write_csv(
        tmp_path / "a.csv.gz",
        [f"B{n},,,1,2,," for n in range(120)],
        map(str.upper, FHVHV_SHORT_COLUMNS),
    )
    output_dir = tmp_path / "out"
    to_lake.csv_to_parquet(spark, [csv_path], str(output_dir))
    assert [
        pq.read_metadata(path).num_rows for path in output_dir.glob("*.parquet")
    ] == [10] * 12
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        to_lake.csv_to_parquet(spark, [csv_path], str(output_dir))
    with pytest.raises(ValueError, match="header"):
        to_lake.csv_to_parquet(
            spark, [csv_path], str(tmp_path / "other"), service="yellow"
        )


def test_header_is_validated_for_every_file(spark, tmp_path, caplog):
    lines = ["B1,,,1,2,,"] * 200
    columns = list(FHVHV_SHORT_COLUMNS)
    input_paths = [str(tmp_path / "in")]
    write_csv(tmp_path / "in/plain.csv", lines, columns)
    write_csv(
        tmp_path / "in/quoted.csv.gz", lines, [f'"{name.title()}"' for name in columns]
    )
    write_csv(tmp_path / "in/reordered.csv", [",".join(columns)], reversed(columns))
    write_csv(tmp_path / "in/unclosed.csv", [], [*columns[:-1], f'"{columns[-1]}'])
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        mismatches_df = find_header_mismatches(
            spark, input_paths, FHVHV_SHORT_COLUMNS
        ).selectExpr("substring_index(file_path, '/', -1)")
        assert_same_rows(mismatches_df, [("reordered.csv",), ("unclosed.csv",)])
    with pytest.raises(ValueError, match="headers in .*reordered.csv.*unclosed.csv"):
        to_lake.csv_to_parquet(spark, input_paths, str(tmp_path / "out"))
    assert (
        to_lake.csv_to_parquet(
            spark, input_paths, str(tmp_path / "out"), any_header=True
        ).count()
        == 401
    )
    assert "expected the columns" in caplog.text


def test_backfill_without_file_count_splits_output_by_size(spark, tmp_path, caplog):
    lake = Lake(spark, str(tmp_path / "lake"), "yellow")
    write_csv(
        tmp_path / "landing/yellow/2020/01/a.csv",
        [*make_trip_lines(*range(300)), "cut off"],
    )
    with scoped_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1024"}
    ), caplog.at_level("INFO", "cabrank"):
        to_lake.backfill_months(str(tmp_path / "landing"), lake, [2020], files=None)
    assert_same_rows(
        lake.read().select("vendorid"), [(vendor,) for vendor in (*range(300), None)]
    )
    assert len(get_data_files(lake.read())) > 4 and "'invalid_lines': 1" in caplog.text


def test_month_of_identical_rows_is_split_evenly_across_24_files(spark, tmp_path):
    trips_df = create_source_df(
        spark, "fhvhv_trips", *[{"pickup_datetime": NOON}] * 1200, {}
    )
    stored_df = to_lake.split_by_pickup_month(trips_df, str(tmp_path / "out"))
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("out/pickup_year=2021/*/*.parquet")
    ]
    assert len(row_counts) == 24 and max(row_counts) - min(row_counts) <= 4
    assert_same_rows(stored_df.select(trips_df.columns), to_tuples(trips_df))


def test_monthly_partitions_contain_all_fhvhv_trips(spark, any_data_dir):
    partition_stats_df = queries.fhvhv_split_monthly_files(spark, any_data_dir)
    expected_sql = """
        SELECT year(pickup_datetime)::INT AS pickup_year, month(pickup_datetime)::INT AS pickup_month,
               count(*) AS row_count, round(sum(driver_pay), 2) AS driver_pay, least(count(*), 24)::INT AS file_count
        FROM fhvhv_trips GROUP BY ALL"""
    assert_matches_sql(partition_stats_df, expected_sql, any_data_dir)


def test_reading_file_splits_drops_header_once_and_preserves_line_numbers(
    spark, tmp_path
):
    lines = [f"line {line_no}" if line_no % 50 else "h" for line_no in range(2, 600)]
    path = write_csv(tmp_path / "a.csv", lines, ["h"])
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        assert_same_rows(
            read_lines(spark, [path]).select("line_text"), [(line,) for line in lines]
        )
        numbered_df = read_numbered_lines(spark, [path]).select("line_no", "line_text")
        assert_same_rows(numbered_df, enumerate(["h", *lines], start=1))


def test_large_gzip_file_is_repartitioned(spark, tmp_path):
    write_csv(tmp_path / "large.csv.gz", make_trip_lines(*range(3000)))
    write_csv(tmp_path / "small.csv.gz", make_trip_lines(-1))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        rows = to_tuples(
            read_lines(spark, [str(tmp_path)], large_gzip=1000).selectExpr(
                "*", "spark_partition_id()"
            )
        )
    assert Counter(line for _, line, _ in rows) == Counter(
        make_trip_lines(*range(-1, 3000))
    )
    assert (
        len(
            {
                partition_id
                for path, _, partition_id in rows
                if path.endswith("large.csv.gz")
            }
        )
        > 1
    )


def test_unclosed_quote_is_quarantined_as_field_count_error(spark, tmp_path):
    lines = ["header", 'B1,,,1,2,,"open', 'B1,,,x,y,,"a, b"', '"B1",,,"1","",,"a, b"']
    archive_df = create_small_df(
        spark,
        [("fhv/2019/01/a.csv", *line) for line in enumerate(lines, start=1)],
        ARCHIVE_SCHEMA,
    )
    rejected_df, report_df = inspection.quarantine_bad_lines(archive_df, str(tmp_path))
    expected = [(2, "field_count", None), (3, "bad_value", "pulocationid")]
    assert_same_rows(rejected_df.select("line_no", "reason", "bad_column"), expected)
    assert to_tuples(report_df) == [("fhv/2019/01/a.csv", 1, 2)]


def test_monthly_revenue_overwrites_file_but_not_table(
    spark, workspace, odd_data_dir, tmp_path
):
    input_paths = source_path(odd_data_dir, "gre*"), source_path(
        odd_data_dir, "yellow_trips"
    )
    for _ in range(2):
        revenue.write_monthly_revenue(spark, *input_paths, str(tmp_path))
    assert len(list(tmp_path.glob("*.parquet"))) == 1
    revenue.store_monthly_revenue(spark, *input_paths, workspace.table("revenue"))
    with pytest.raises(FileExistsError):
        revenue.store_monthly_revenue(spark, *input_paths, workspace.table("revenue"))


def test_write_parquet_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = write_csv(tmp_path / "keep.csv", [])
    for output_path in (str(tmp_path), unrelated_file):
        with pytest.raises(FileExistsError, match="keep.csv"):
            write_parquet(spark.range(1), output_path, replace=True)
    assert (tmp_path / "keep.csv").exists()


def test_hourly_revenue_writes_20_files(spark, data_dir, tmp_path):
    revenue.write_hourly_revenue(
        read_source(spark, data_dir, "yellow_trips"), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.parquet"))) == 20
