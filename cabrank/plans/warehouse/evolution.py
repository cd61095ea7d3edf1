"""Schema evolution: incoming batches may add or omit columns, but may not change a column's type."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabrank.sources.tables import Table

log = logging.getLogger(__name__)


class TypeConflict(NamedTuple):
    column: str
    stored_type: str
    delivered_type: str


class EvolvingTable:
    """A table that holds batches of multiple schema versions, tagged with a `schema_version` column.

    Columns are matched by name, so `renames` must map each renamed column from its new name to its name in
    the table. Otherwise the rename is treated as one dropped column and one added column.
    """

    def __init__(
        self, spark: SparkSession, name: str, renames: Mapping[str, str] | None = None
    ):
        self._table = Table.open(spark, name)
        self._renames = dict(renames or {})

    def read(self) -> DataFrame:
        return self._table.read()

    def offer(self, version: int, batch_df: DataFrame) -> list[TypeConflict]:
        """Append a batch, or reject the entire batch and return its type conflicts.

        Adding a column only updates the catalog. Existing files are not rewritten and return null for it.
        """
        table = self._table
        incoming_df = batch_df.withColumnsRenamed(self._renames).select(
            lit(version).alias("schema_version"), "*"
        )
        table.create_if_absent(like=incoming_df)
        stored_types = {name.lower(): dtype for name, dtype in table.read().dtypes}

        conflicts = [
            TypeConflict(name, stored_types[name.lower()], dtype)
            for name, dtype in incoming_df.dtypes
            if stored_types.get(name.lower(), dtype) != dtype
        ]
        if conflicts:
            log.warning("refused version %d for %s: %s", version, table.name, conflicts)
            return conflicts

        if new_columns := [
            f"`{name}` {dtype}"
            for name, dtype in incoming_df.dtypes
            if name.lower() not in stored_types
        ]:
            table.spark.sql(
                f"ALTER TABLE {table.name} ADD COLUMNS ({', '.join(new_columns)})"
            )
        table.append(incoming_df.to(table.read().schema))
        return []
