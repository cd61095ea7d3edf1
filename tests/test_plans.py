"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import pytest
from pyspark.sql.functions import col

from cabrank import workspace as workspaces
from cabrank.operators.sizing import broadcast_if_small
from cabrank.plans.exploration import queries as exploration
from cabrank.plans.models import queries as models
from cabrank.plans.quality import queries as quality
from cabrank.plans.reports import queries as reports
from cabrank.plans.reports import revenue
from cabrank.session import scoped_settings
from cabrank.sources.datasets import read_cab_services, read_source
from cabrank.sources.layout import Layout, Partitioning
from cabrank.streaming import queries as streaming
from cabrank.streaming.outputs import ChangeTable
from tests.support.builders import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    limits = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    with scoped_settings(spark, limits):
        yield


def test_staging_partially_deduplicates_before_its_only_shuffle(spark, data_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        models.stg_yellow_trips(spark, data_dir)
    ).split("Exchange")
    assert (
        "Final" in post_shuffle
        and "WindowGroupLimit" in pre_shuffle
        and "Partial" in pre_shuffle
    )


def test_join_side_of_large_or_unknown_size_is_not_broadcast(spark):
    large_df = spark.range(10**9)
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    for right_df in (large_df, unknown_size_df):
        assert "Broadcast" not in get_physical_plan(
            spark.range(10**10).join(broadcast_if_small(right_df), "id")
        )


def test_hourly_revenue_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, data_dir
):
    _, pre_shuffle = get_physical_plan(
        revenue.hourly_revenue(read_source(spark, data_dir, "yellow_trips"))
    ).split("Exchange")
    assert "partial_sum" in pre_shuffle
    assert (
        "struct<tpep_pickup_datetime:timestamp_ntz,pulocationid:bigint,total_amount:double>"
        in pre_shuffle
    )


def test_hourly_report_join_reuses_aggregation_partitioning(spark, data_dir):
    green_df, yellow_df = map(
        revenue.hourly_revenue, read_cab_services(spark, data_dir).values()
    )
    plan = get_physical_plan(revenue.join_hourly_reports(green_df, yellow_df))
    assert "FullOuter" in plan and plan.count("Exchange") == 2


def test_rewrite_shuffles_existing_rows_only_when_clustering(spark, data_dir):
    trips_df = read_source(spark, data_dir, "yellow_trips")
    by_month = Partitioning("month", "tpep_pickup_datetime", "month")
    assert "Exchange" not in get_physical_plan(Layout(by_month).rearrange(trips_df))
    existing_branch, new_branch = get_physical_plan(
        Layout(by_month).rearrange(trips_df, trips_df)
    ).split("Exchange")
    assert existing_branch.count("FileScan") == new_branch.count("FileScan") == 1
    assert "rangepartitioning" in get_physical_plan(
        Layout(by_month, ("vendorid",)).rearrange(trips_df)
    )


def test_change_table_pushes_down_filter_without_shuffling_older_rows(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), "id bigint, rides bigint", ["id"])
    for batch_id, num_keys in enumerate([1000, 3]):
        table.write(
            spark.range(num_keys).withColumn("rides", col("id") + batch_id), batch_id
        )
    older_branch, _ = get_physical_plan(table.read().filter("rides > 5")).split(
        "Exchange", 1
    )
    assert "batch-0" in older_branch and "GreaterThan(rides,5)" in older_branch


def test_license_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(hvfhs_license_num,HV0003)" in get_physical_plan(
        exploration.fhvhv_license_trips(spark, data_dir)
    )


def test_duplicate_audit_compares_only_rows_with_duplicate_keys(spark, data_dir):
    _, *expand_inputs = get_physical_plan(
        quality.dq_duplicate_trip_keys(spark, data_dir)
    ).split("Expand")
    assert all(
        "LeftSemi" in subplan.partition("FileScan")[0] for subplan in expand_inputs
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.fhvhv_base_ids,
        streaming.avro_rides_decode,
        exploration.sql_overlong_trips,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert not any(
        operator in plan for operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_workspace_root_is_under_session_checkpoint_dir(spark):
    assert (
        workspaces.get_checkpoint_dir(spark).removeprefix("file:")
        in workspaces.Workspace(spark).root
    )


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspaces.get_checkpoint_dir(spark)
