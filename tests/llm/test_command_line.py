"""Tests for the corpus operator CLI."""

from cabrank.llm import queries
from cabrank.llm.__main__ import main
from tests.support.compare import assert_same_rows, to_tuples


def test_runs_query_by_name_and_writes_output(spark, data_dir, tmp_path):
    main(["license_findings", data_dir, "--output", str(tmp_path / "found")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "found")),
        to_tuples(queries.license_findings(spark, data_dir)),
    )
