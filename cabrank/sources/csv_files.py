"""Read plain or gzipped CSV files. A path may be a file, a directory or a glob pattern."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
)

from cabrank.functions.text_values import split_line_sql
from cabrank.operators.csv_lines import NOT_BLANK
from cabrank.operators.sizing import estimated_bytes
from cabrank.schemas import Columns, to_ddl
from cabrank.workspace import checkpoint_df

LARGE_GZIP_BYTES = 64 << 20

_SENTINEL_CHAR = chr(0xFFFF)

# Split lines on LF only. By default, the readers also treat CR as a line terminator.
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Only the CSV reader can skip each file's header while still splitting large files. Using LF, which cannot
# occur within a line, for the delimiter and quote makes it return each line as a single field.
WHOLE_LINE_OPTIONS = {**_LINE_OPTIONS, "header": "true", "sep": "\n\n", "quote": "\n"}

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
EXACT_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def strip_carriage_return_sql(line: str) -> str:
    """Return a SQL expression that strips the trailing carriage return left by CRLF line endings."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def read_lines(
    spark: SparkSession, paths: Sequence[str], large_gzip: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Return `file_path` and `line_text` for each line, skipping headers and blank lines."""
    return repartition_lines(
        spark.read.schema("line_text string")
        .options(**WHOLE_LINE_OPTIONS)
        .csv(list(paths)),
        large_gzip,
    )


def repartition_lines(
    scan_df: DataFrame, large_gzip: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Return `file_path` and `line_text` for a file scan's non-blank lines, partitioned for parallel parsing.

    Gzip is not splittable, so one task decompresses each file. Parsing is far more expensive, so lines from
    gzip files over `large_gzip` bytes are rebalanced first. All other files are read without a shuffle.
    """

    def select_lines(predicate: Column) -> DataFrame:
        line_expr = f"{strip_carriage_return_sql('line_text')} AS line_text"
        return (
            scan_df.filter(predicate)
            .selectExpr("_metadata.file_path", line_expr)
            .filter(NOT_BLANK)
        )

    if estimated_bytes(scan_df) <= large_gzip:
        return select_lines(lit(True))
    is_large_gzip = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") > large_gzip
    )
    return select_lines(~is_large_gzip).union(
        select_lines(is_large_gzip).hint("rebalance")
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return `file_path`, `line_no` (1-based) and `line_text` for every line, without sorting any file.

    Lines are numbered within their input split, then offset by the line count of the preceding splits.
    The checkpoint ensures that both sides of the join see the same splits.
    """
    text_df = spark.read.options(**_LINE_OPTIONS).text(list(paths))
    lines_df = checkpoint_df(
        text_df.select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            expr(strip_carriage_return_sql("value")).alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_path", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_path", "split", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    joined_df = lines_df.join(offsets_df, ["file_path", "split"])
    return joined_df.select(
        "file_path", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def read_untyped(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all columns as strings, taking the column names from the header."""
    return spark.read.options(**EXACT_TEXT_OPTIONS, recursiveFileLookup="true").csv(
        list(paths)
    )


def find_header_mismatches(
    spark: SparkSession, paths: Sequence[str], expected_columns: Columns
) -> DataFrame:
    """Return `file_path` and `header` for each file whose header doesn't list the expected columns in order.

    Headers are compared case-insensitively. Only the first split of each file is read, as raw text.
    """
    text_df = spark.read.options(**_LINE_OPTIONS).text(list(paths))
    headers_df = (
        text_df.filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_path",
            "value",
            monotonically_increasing_id().alias("serial"),
        )
        .groupBy("file_path")
        .agg(min_by(expr(strip_carriage_return_sql("value")), "serial").alias("header"))
    )
    return headers_df.filter(
        expr(split_line_sql("lower(header)")) != lit(list(expected_columns))
    )


def read_seed(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a manually maintained lookup file. Unlike trip files, seeds fail on any malformed line or header."""
    reader = spark.read.schema(to_ddl(columns)).options(**EXACT_TEXT_OPTIONS)
    return reader.csv(
        path,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=_SENTINEL_CHAR,
    )


def write_seed(df: DataFrame, path: str) -> None:
    """Write a lookup table in the format `read_seed` expects: nulls as empty fields, empty strings as `""`."""
    df.write.options(**EXACT_TEXT_OPTIONS).csv(path)
