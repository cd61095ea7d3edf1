"""Inspect raw CSV lines before loading: quarantine malformed lines and infer schemas.

Both jobs take numbered lines, from the line archive or from `csv_files.read_numbered_lines`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabrank.operators.conform import union_all
from cabrank.operators.csv_lines import (
    IS_DATA_LINE,
    infer_column_types,
    parse_lines,
    table_definitions,
)
from cabrank.schemas import CSV_LAYOUTS
from cabrank.sources.line_archive import in_folders
from cabrank.sources.parquet_files import write_parquet


class QuarantineResult(NamedTuple):
    rejected_lines: DataFrame
    file_report: DataFrame


class ProposedSchemas(NamedTuple):
    column_types: DataFrame
    definitions: DataFrame


def quarantine_bad_lines(lines_df: DataFrame, output: str) -> QuarantineResult:
    """Validate each line against the schema of the service in its path prefix.

    Writes rejected lines, in full and with the rejection reason, to `output/rejected_lines`, and per-file
    accepted and rejected counts to `output/file_report`. Each line is parsed only once, because the accepted
    count is derived as the data line count minus the rejected count.
    """
    rejected_df = union_all(
        parse_lines(in_folders(lines_df, [service]).filter(IS_DATA_LINE), schema)
        .filter("reason IS NOT NULL")
        .select("file_path", "line_no", "reason", "bad_column", "line_text")
        for service, schema in CSV_LAYOUTS.items()
    )
    rejected_df = write_parquet(rejected_df, f"{output}/rejected_lines")

    input_counts_df = in_folders(lines_df, list(CSV_LAYOUTS)).selectExpr(
        "file_path", f"CAST({IS_DATA_LINE} AS int) AS accepted", "0 AS rejected"
    )
    report_df = (
        input_counts_df.unionByName(
            rejected_df.selectExpr("file_path", "-1 AS accepted", "1 AS rejected")
        )
        .groupBy("file_path")
        .agg(
            F.sum("accepted").alias("accepted_lines"),
            F.sum("rejected").alias("rejected_lines"),
        )
    )
    return QuarantineResult(
        rejected_df, write_parquet(report_df, f"{output}/file_report")
    )


def propose_schemas(lines_df: DataFrame, output: str) -> ProposedSchemas:
    """Infer each file's column types and write them, with the resulting table definitions, under `output`."""
    column_types_df = write_parquet(
        infer_column_types(lines_df), f"{output}/column_types"
    )
    return ProposedSchemas(
        column_types_df,
        write_parquet(table_definitions(column_types_df), f"{output}/definitions"),
    )
