"""Output handling for command results."""

from pyspark.sql import DataFrame

from cabrank.sources.parquet_files import write_parquet

PREVIEW_ROWS = 50


def deliver(df: DataFrame, output: str | None = None) -> None:
    """Write `df` as Parquet to the new directory `output`, or show its first rows if no output is given."""
    if output:
        write_parquet(df, output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)
