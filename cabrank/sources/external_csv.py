"""Typed SQL access to CSV files through external tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabrank.operators.csv_lines import NOT_BLANK, parse_lines_sql
from cabrank.schemas import Columns
from cabrank.sources import catalog
from cabrank.sources.csv_files import (
    WHOLE_LINE_OPTIONS,
    repartition_lines,
    strip_carriage_return_sql,
)


class ExternalCsvTable:
    """An external table of raw lines (`NAME_lines`) and a typed view of its valid rows (`NAME`)."""

    def __init__(self, spark: SparkSession, name: str, layout: Columns):
        self.spark = spark
        self.name = name
        self.layout = layout
        self._lines_table = f"{name}_lines"

    def declare(self, patterns: Sequence[str]) -> None:
        """Create or replace the table and the view without reading or copying any files."""
        catalog.replace_external_table(
            self.spark,
            self._lines_table,
            patterns,
            {"line_text": "string"},
            "csv",
            WHOLE_LINE_OPTIONS,
        )
        lines_sql = f"(SELECT {strip_carriage_return_sql('line_text')} AS line_text FROM {self._lines_table})"
        parsed_sql = parse_lines_sql(
            f"(SELECT line_text FROM {lines_sql} WHERE {NOT_BLANK})", self.layout
        )
        valid_sql = (
            f"SELECT {', '.join(self.layout)} FROM {parsed_sql} WHERE reason IS NULL"
        )
        catalog.replace_view(self.spark, self.name, valid_sql)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def lines(self) -> DataFrame:
        """Return all raw data lines, including invalid ones."""
        return repartition_lines(self.spark.table(self._lines_table))
