"""Unit tests for the reusable operators, using synthetic data."""

import random
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from cabrank.operators import checks
from cabrank.operators.conform import conform_services
from cabrank.operators.dedup import first_per_key, anti_join
from cabrank.operators.running import (
    add_sort_position_distributed,
    with_quantile_blocks,
    with_running_aggregate,
)
from cabrank.operators.tally import WriteMetrics
from cabrank.operators.user_code import python_rule, score_batches
from cabrank.operators.zones import find_orphan_zone_rows
from cabrank.plans.exploration import queries
from cabrank.plans.reports import enrichment
from cabrank.sources.datasets import read_source, create_small_df
from tests.support.compare import assert_same_rows, to_tuples


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "b"),
        (1, 5, "B"),
        (None, 2, "x"),
        (None, 1, "y"),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = first_per_key(
            create_small_df(spark, input_rows, "k int, n int, t string"), ["k"]
        )
        assert_same_rows(deduped_df, [(1, 5, "B"), (None, 1, "y")])


def test_anti_join_is_null_safe(spark):
    df, existing_df = (
        create_small_df(spark, keys, "k int")
        for keys in ([(1,), (2,), (None,)], [(1,), (None,)])
    )
    assert_same_rows(anti_join(df, existing_df, ["k"]), [(2,)])


def test_finds_orphan_rows_when_zone_lookup_contains_null(spark):
    trips_df = create_small_df(spark, [(1,), (2,), (None,)], "zone bigint")
    zones_df = create_small_df(spark, [(1,), (None,)], "locationid bigint")
    assert_same_rows(find_orphan_zone_rows(trips_df, zones_df, "zone"), [(2,)])


def test_conform_services_unions_by_name_in_first_service_column_order(spark):
    green_df = create_small_df(spark, [(1, 2, 3)], "b int, lpep_a int, only_green int")
    yellow_df = create_small_df(spark, [(4, 5)], "tpep_a int, B int")
    conformed_df = conform_services({"green": green_df, "yellow": yellow_df})
    assert conformed_df.columns == ["b", "a", "service_type"]
    assert_same_rows(conformed_df, [(1, 2, "green"), (5, 4, "yellow")])


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, int.__add__), (F.max, max)])
def test_running_aggregate_spans_blocks_and_starts_from_initial_values(
    spark, aggregate, combine
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n * n, rng.randrange(n + 1))
        for n in range(200)
    ]
    initial_values = {"hot": 40, None: 7, "absent": 1}
    result_df = with_running_aggregate(
        with_quantile_blocks(
            create_small_df(spark, rows, "k string, position bigint, v bigint"),
            "position",
        ),
        "so_far",
        aggregate,
        col("v"),
        keys=["k"],
        block=col("block"),
        order=[col("position")],
        carried=create_small_df(
            spark, initial_values.items(), "k string, so_far bigint"
        ),
    )
    expected = []
    for key in ("hot", "cold", None):
        key_rows = [row for row in rows if row[0] == key]
        _, *running_values = accumulate(
            (row[2] for row in key_rows), combine, initial=initial_values.get(key, 0)
        )
        expected += [
            (*row, value) for row, value in zip(key_rows, running_values, strict=True)
        ]
    assert_same_rows(result_df.drop("block"), expected)


def test_quantile_blocks_are_balanced_on_skewed_data(spark):
    df = spark.range(8000).selectExpr("IF(id < 6000, id, id * 1000000000) AS position")
    block_sizes = [
        row["count"]
        for row in with_quantile_blocks(df, "position")
        .groupBy("block")
        .count()
        .collect()
    ]
    assert sum(block_sizes) == 8000 and max(block_sizes) < 8000 / 6


def test_sort_positions_are_consecutive_with_nulls_last(spark):
    df = create_small_df(
        spark, [(None, 1), (2, None), (2, 5), (1, 9), (None, 0)], "a int, b int"
    )
    numbered_df = add_sort_position_distributed(df, col("a"), asc_nulls_last("b"))
    assert_same_rows(
        numbered_df, [(1, 9, 1), (2, 5, 2), (2, None, 3), (None, 0, 4), (None, 1, 5)]
    )


def test_counts_failing_rows_for_each_check_type(spark):
    df = create_small_df(
        spark,
        [(1, "a"), (1, "b"), (1, "b"), (2, "z"), (None, None), (None, None)],
        "n int, t string",
    )
    parent_tables = {
        "letters": create_small_df(
            spark, [("a",), ("a",), ("b",), (None,)], "letter string"
        )
    }
    quality_checks = [
        checks.Unique("n"),
        checks.Unique("t"),
        checks.NotNull("n"),
        checks.AcceptedValues("n", (2, 3)),
        checks.Relationship("t", "letters", "letter"),
        checks.Custom("n", "n = 1 AND t <> 'a'"),
        checks.Custom("n", "n > 9"),
    ]
    assert checks.count_failures(df, quality_checks, parent_tables) == (
        6,
        [3, 2, 2, 3, 1, 2, 0],
    )


def test_score_batches_limits_batch_size_and_preserves_integer_precision(spark):
    def model(batch):
        assert len(batch) <= 7
        return pd.Series(
            [None if pd.isna(value) else value % 10 for value in batch["n"]],
            dtype="Float64",
        )

    df = spark.range(0, 50, 1, 1).selectExpr(f"IF(id % 9 = 0, NULL, id + {2**60}) AS n")
    scored_rows = to_tuples(score_batches(df, model, ["n"], "digit", batch_rows=7))
    assert len(scored_rows) == 50 and all(
        digit == (None if n is None else n % 10) for n, digit in scored_rows
    )


def test_write_metrics_are_collected_when_no_rows_are_written(spark, tmp_path):
    metrics = WriteMetrics(spark.range(10), seen=count("*"))
    metrics.rows.where("id > 99").repartition("id").sortWithinPartitions(
        "id"
    ).write.parquet(str(tmp_path / "out"))
    assert metrics.result() == {"seen": 10}


EXACT_BASES = """
    SELECT unnest([coalesce(strftime(pickup_datetime, '%Y-%m'), 'unknown'), 'all']) AS period,
           dispatching_base_num AS item FROM fhv_trips"""
EXACT_TRIP_KEYS = """
    SELECT service, unnest([strftime(pickup, '%Y-%m'), 'all']) AS period, (vendorid, pickup) AS item
    FROM (SELECT 'Green' AS service, vendorid, lpep_pickup_datetime AS pickup FROM green_trips
          UNION ALL SELECT 'Yellow', vendorid, tpep_pickup_datetime FROM yellow_trips)
    WHERE vendorid IS NOT NULL AND pickup IS NOT NULL"""


def test_python_rule_overrides_built_in_rule(spark, odd_data_dir):
    trips_df = read_source(spark, odd_data_dir, "fhvhv_trips")
    python_rule_df = enrichment.with_base_ids(
        trips_df, python_rule(enrichment.base_id_of, "string")
    )
    assert_same_rows(python_rule_df, to_tuples(enrichment.with_base_ids(trips_df)))
    lengths_df = enrichment.with_base_ids(
        trips_df, python_rule(lambda base: len(base or ""), "int")
    ).select("base_id")
    assert_same_rows(
        lengths_df,
        to_tuples(trips_df.selectExpr("length(coalesce(dispatching_base_num, ''))")),
    )
