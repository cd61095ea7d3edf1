"""Declarative data quality checks. All checks on a table run in a single scan."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cabrank.operators.conform import union_all
from cabrank.operators.sizing import broadcast_if_small

Severity = Literal["warn", "error"]

_ALL_ROWS = -1


class DataQualityError(Exception):
    """Raised when data fails a required check."""


@dataclass(frozen=True)
class Check:
    """Base class for a check on `column`. Nulls pass every check except `NotNull`."""

    column: str
    severity: Severity = field(default="error", kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in ("warn", "error"):
            raise ValueError(
                f"severity must be 'warn' or 'error', not {self.severity!r}"
            )


@dataclass(frozen=True)
class Unique(Check):
    """Uniqueness check: every row with a duplicated value fails."""

    kind = "unique"


@dataclass(frozen=True)
class NotNull(Check):
    kind = "not_null"


@dataclass(frozen=True)
class AcceptedValues(Check):
    kind = "accepted_values"
    values: tuple[int | str, ...]


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check: the value must exist in column `key` of the `parent` table."""

    kind = "relationships"
    parent: str
    key: str


@dataclass(frozen=True)
class Custom(Check):
    """Custom check: a row fails if the SQL predicate `fails_when` is true."""

    kind = "custom"
    fails_when: str


def _build_failure_conditions(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[Column]]:
    """Return `df` joined to the required parent keys, and a failure condition for each check."""
    conditions = []
    for check_index, check in enumerate(checks):
        value = col(check.column)
        match check:
            case NotNull():
                conditions.append(value.isNull())
            case AcceptedValues():
                conditions.append(value.isNotNull() & ~value.isin(list(check.values)))
            case Custom():
                conditions.append(expr(check.fails_when))
            case Relationship():
                join_key = f"_parent_{check_index}"
                parent_keys_df = (
                    parents[check.parent]
                    .select(col(check.key).alias(join_key))
                    .distinct()
                )
                df = df.join(
                    broadcast_if_small(parent_keys_df), value == col(join_key), "left"
                )
                conditions.append(value.isNotNull() & isnull(join_key))
            case _:
                raise ValueError(f"{check} can't be decided row by row")
    return df, conditions


def failing_rows(
    df: DataFrame, checks: Mapping[str, Check], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows that fail any check, with a `failed_checks` array of the check names in declaration order."""
    joined_df, conditions = _build_failure_conditions(
        df, list(checks.values()), parents
    )
    failed_names = array(
        *(
            when(condition, name)
            for name, condition in zip(checks, conditions, strict=True)
        )
    )
    fails_any = coalesce(
        *(when(condition, True) for condition in conditions), lit(False)
    )
    return joined_df.filter(fails_any).select(
        *df.columns, array_compact(failed_names).alias("failed_checks")
    )


def count_failures(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame]
) -> tuple[int, list[int]]:
    """Return the total row count and the number of failing rows for each check."""
    return count_failures_for_tables([(df, checks)], parents)[0]


def count_failures_for_tables(
    tables: Sequence[tuple[DataFrame, Sequence[Check]]],
    parents: Mapping[str, DataFrame],
) -> list[tuple[int, list[int]]]:
    """Compute `count_failures` for several tables in one job, so that common shuffles are reused."""
    if not tables:
        return []
    counts_df = union_all(
        _aggregate_failure_counts(df, checks, parents).withColumn(
            "table", lit(table_index)
        )
        for table_index, (df, checks) in enumerate(tables)
    )
    counts = Counter(
        {(row.table, row.number): row.votes for row in counts_df.collect()}
    )
    return [
        (
            counts[table_index, _ALL_ROWS],
            [counts[table_index, check_index] for check_index in range(len(checks))],
        )
        for table_index, (_, checks) in enumerate(tables)
    ]


def _aggregate_failure_counts(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return failure counts (column `votes`) by check index (column `number`).

    Each row emits one marker for the total row count, one per failed row-level check, and one with its value
    per uniqueness check. After partial aggregation, only the uniqueness markers add significant shuffle volume.
    """
    row_checks = [check for check in checks if not isinstance(check, Unique)]
    joined_df, conditions = _build_failure_conditions(df, row_checks, parents)
    condition_by_check = dict(zip(row_checks, conditions, strict=True))

    def build_marker(check_index: int, value: Column) -> Column:
        return struct(
            lit(check_index).alias("number"), value.cast("string").alias("value")
        )

    markers = [build_marker(_ALL_ROWS, lit(None))]
    for check_index, check in enumerate(checks):
        if isinstance(check, Unique):
            markers.append(
                when(
                    col(check.column).isNotNull(),
                    build_marker(check_index, col(check.column)),
                )
            )
        else:
            markers.append(
                when(condition_by_check[check], build_marker(check_index, lit(None)))
            )
    return (
        joined_df.select(inline(array(*markers)))
        .filter("number IS NOT NULL")
        .groupBy("number", "value")
        .count()
        .filter("value IS NULL OR count > 1")
        .groupBy("number")
        .agg(F.sum("count").alias("votes"))
    )
