"""Tests for the row-level diff between a release candidate and production, using synthetic data."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, when

from cabrank.plans.models import core, release
from cabrank.plans.models.build import Warehouse
from cabrank.plans.models.project import Model
from cabrank.plans.warehouse.scan_costs import _capture_event_log
from cabrank.sources.layout import Layout, Partitioning
from cabrank.sources.tables import Table
from tests.support.builders import get_data_files, create_source_df
from tests.support.compare import assert_same_rows


def changes(production_df, candidate_df):
    return release.differences(production_df, candidate_df, ["id"]).drop(
        "production", "candidate"
    )


def test_preview_does_not_shuffle_values_of_unchanged_rows(spark, workspace, tmp_path):
    num_rows, row_bytes = 5000, 640
    note_col = concat(
        *(sha2(concat_ws("-", "id", lit(part)), 256) for part in range(row_bytes // 64))
    )
    notes_df = spark.range(num_rows, numPartitions=2).withColumn("note", note_col)
    edited_df = notes_df.withColumn("note", when(col("id") != 7, col("note")))
    model = Model(
        "notes",
        "table",
        (),
        lambda: notes_df,
        layout=Layout(Partitioning("first_id", "id", 1000)),
    )
    production = Warehouse(spark, workspace.schema, [model])
    production.materialize(model)

    with _capture_event_log(spark, tmp_path.as_uri()):
        result = release.preview(
            production, [replace(model, define=lambda: edited_df)], "", "notes", ["id"]
        )
    shuffle_bytes = F.sum(
        "`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Bytes Written`"
    )
    assert (
        spark.read.json(str(tmp_path)).agg(shuffle_bytes).first()[0]
        < num_rows * row_bytes / 4
    )
    assert_same_rows(
        result.differences.select("id", "change_type", "changed_columns"),
        [(7, "changed", ["note"])],
    )
    assert result.production_rows == result.candidate_rows == num_rows


@pytest.mark.parametrize("words", [1, 1 << 20], ids=["shared_bits", "own_bits"])
def test_diff_is_exact_for_null_keys_duplicate_keys_and_swapped_nulls(
    spark, monkeypatch, words
):
    monkeypatch.setattr(release, "BITMAP_WORDS", words)
    schema = "id bigint, a double, `b.c` double, name string"
    unchanged = [(row_id, 1.0, None, "x") for row_id in range(100, 400)]
    unchanged += [(1, float("nan"), None, None), (2, 1.0, 1.0, "x"), (2, 1.0, 1.0, "x")]
    unchanged += [(3, 1.0, 1.0, "x"), (3, 2.0, 1.0, "x")]
    old = [
        (None, 1.0, 1.0, "x"),
        (4, 1.0, None, "x"),
        (5, 0.0, 1.0, "x"),
        (6, 1.0, 1.0, ""),
        (7, None, None, None),
    ]
    new = [
        (None, 1.0, 1.0, "X"),
        (4, None, 1.0, "x"),
        (5, -0.0, 1.0, "x"),
        (6, 1.0, 1.0, None),
        (8, None, None, None),
    ]
    expected = [
        (None, "changed", ["name"]),
        (3, "changed", ["a"]),
        (3, "changed", ["a"]),
        (4, "changed", ["a", "b.c"]),
        (6, "changed", ["name"]),
        (7, "removed", None),
        (8, "added", None),
    ]
    assert_same_rows(
        changes(
            *(spark.createDataFrame(unchanged + rows, schema) for rows in (old, new))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("array(1, NULL)", "array(NULL, 1)"),
        ("CAST(1 AS DECIMAL(9, 2))", "CAST(10 AS DECIMAL(9, 1))"),
    ],
    ids=["nested_null", "other_scale"],
)
def test_diff_detects_changes_despite_spark_hash_collisions(spark, old, new):
    dfs = (spark.sql(f"SELECT 1 AS id, {value} AS value") for value in (old, new))
    assert_same_rows(changes(*dfs), [(1, "changed", ["value"])])


def test_fact_trips_uses_zstd_for_initial_write_and_appends(spark, workspace, tmp_path):
    trip = {"vendorid": 1, "pulocationid": 1, "dolocationid": 1}
    sources = {
        "green_trips": trip,
        "yellow_trips": trip,
        "taxi_zones": {"locationid": 1, "borough": "North"},
    }
    for name, row in sources.items():
        create_source_df(spark, name, row).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    Warehouse(spark, workspace.schema).materialize_from(str(tmp_path), "fact_trips")
    fact_table = Table.open(spark, workspace.table("fact_trips"))
    fact_table.append(fact_table.read())
    assert fact_table.layout == replace(core.FACT_LAYOUT, compression="zstd")
    assert [
        path.endswith(".zstd.parquet") for path in get_data_files(fact_table.read())
    ] == [True, True]


def test_layout_deserializes_without_compression_codec():
    assert Layout.from_json('{"partitioning": null, "cluster_by": ["id"]}') == Layout(
        cluster_by=("id",)
    )
