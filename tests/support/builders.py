"""Helpers for building small test inputs."""

import datetime as dt
import gzip
import json
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabrank.schemas import JSON_MESSAGE, SOURCE_TABLES, YELLOW_COLUMNS, to_ddl
from cabrank.sources.datasets import create_small_df
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.topics import FolderTopic
from tests.support.odd_tables import csv_line

NOON = dt.datetime(2021, 1, 1, 12)


def at(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def create_source_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling unspecified columns with null."""
    columns = SOURCE_TABLES[table_name]
    return create_small_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        to_ddl(columns),
    )


def yellow_line(**values: object) -> str:
    return csv_line([values.get(name) for name in YELLOW_COLUMNS])


def write_csv(
    path: Path,
    lines: Iterable[str],
    header: Iterable[str] = YELLOW_COLUMNS,
    line_end: str = "\n",
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_end for line in [",".join(header), *lines]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def get_data_files(df: DataFrame) -> set[str]:
    return {
        row.file_path for row in df.select("_metadata.file_path").distinct().collect()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def message(offset: int, key: str | None, seconds: float, **fields: object) -> tuple:
    return offset, 0, key, at(seconds), json.dumps(fields, default=str)


class StreamHarness:
    """Manage a topic and job directory for streaming tests. Each `deliver` restarts the job to process one batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.topic = FolderTopic.create(spark, str(folder / "topic"))
        self.run = StreamRun(str(folder / "job"), partitions=2)
        self.output = str(folder / "output")

    def send(self, messages: Sequence[tuple], topic: FolderTopic | None = None) -> None:
        (topic or self.topic).replay(
            create_small_df(self.spark, messages, to_ddl(JSON_MESSAGE))
        )

    def deliver(
        self,
        messages: Sequence[tuple],
        start_query: Callable[[DataFrame], StreamingQuery],
    ) -> StreamingQuery:
        self.send(messages)
        return self.catch_up(start_query)

    def catch_up(
        self, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> StreamingQuery:
        query = start_query(self.topic.stream())
        query.awaitTermination()
        return query

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.run.path("checkpoint"), "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
