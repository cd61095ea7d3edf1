"""Per-run temporary storage in a directory shared by all executors."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cabrank.session import is_local
from cabrank.sources import catalog
from cabrank.sources.storage import Storage

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabrank-"))
    return sc.getCheckpointDir()


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so the result survives executor loss."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table under `folder` (a new workspace by default) and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder or Workspace(spark).root}/{uuid.uuid4().hex[:16]}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of `stored` whose tables are deleted when the context exits."""
    with Storage(spark).scratch_folder(get_checkpoint_dir(spark)) as scratch_dir:
        yield partial(stored, folder=scratch_dir)


class Workspace:
    """A temporary directory and catalog schema for one run. Both are removed when the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"cabrank_{uuid.uuid4().hex[:16]}"
        self.root = Storage(spark).make_temporary_folder(
            f"{get_checkpoint_dir(spark)}/{self.name}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @cached_property
    def schema(self) -> str:
        catalog.create_schema(self.spark, self.name, self.path("warehouse"))
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._drop_schema)
        return self.name

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def _drop_schema(self) -> None:
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP SCHEMA IF EXISTS {self.name} CASCADE")
