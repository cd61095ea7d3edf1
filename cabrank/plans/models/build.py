"""Build and test the declared models in one schema."""

import logging
from collections.abc import Collection, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabrank.operators.caching import cached
from cabrank.operators.checks import (
    DataQualityError,
    Relationship,
    count_failures,
    count_failures_for_tables,
)
from cabrank.plans.models.project import (
    MODELS,
    QUERY_TESTS,
    ZONE_SEED,
    Model,
    QueryTest,
)
from cabrank.plans.models.staging import TEST_RUN_ROWS
from cabrank.schemas import SOURCE_TABLES, ZONE_LOOKUP_COLUMNS
from cabrank.sources import catalog
from cabrank.sources.csv_files import read_seed
from cabrank.sources.datasets import source_path
from cabrank.sources.tables import Table

log = logging.getLogger(__name__)

_STATUS_ORDER = ("pass", "warn", "error")


class CheckResult(NamedTuple):
    model_name: str
    column_name: str
    test_name: str
    severity: str
    failing_rows: int
    status: str


class QueryTestResult(NamedTuple):
    test_name: str
    severity: str
    failing_rows: int
    status: str


class BuildResult(NamedTuple):
    model_name: str
    materialized: str
    status: str
    row_count: int | None


CHECK_RESULT_SCHEMA = "model_name string, column_name string, test_name string, severity string, failing_rows bigint, status string"
QUERY_TEST_RESULT_SCHEMA = (
    "test_name string, severity string, failing_rows bigint, status string"
)
BUILD_RESULT_SCHEMA = (
    "model_name string, materialized string, status string, row_count bigint"
)


def raise_on_error(
    results: Iterable[CheckResult | QueryTestResult | BuildResult],
) -> None:
    """Raise `DataQualityError` if any error-severity test failed. Warnings don't raise."""
    if failed := [result for result in results if result.status == "error"]:
        raise DataQualityError(f"data tests failed: {failed}")


def _build_check_results(
    model: Model, failure_counts: Sequence[int]
) -> list[CheckResult]:
    results = []
    for test, failing_rows in zip(model.tests, failure_counts, strict=True):
        status = test.severity if failing_rows else "pass"
        results.append(
            CheckResult(
                model.name, test.column, test.kind, test.severity, failing_rows, status
            )
        )
        log.log(logging.WARNING if failing_rows else logging.INFO, "%s", results[-1])
    return results


class Warehouse:
    """Builds and tests models in the target `schema`, which also holds their sources.

    `test_run` limits every view to 100 rows for a quick preview. Tables named in `ephemeral` aren't materialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        models: Sequence[Model] = MODELS,
        *,
        test_run: bool = False,
        ephemeral: Collection[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.test_run = test_run
        self.models = {model.name: model for model in models}
        for name in ephemeral:
            if self.models[name].materialized == "view":
                raise ValueError(f"{name} is a view, which stores nothing as it is")
            self.models[name] = replace(self.models[name], materialized="ephemeral")
        catalog.create_schema(spark, schema)

    def attach_sources(self, data_dir: str, names: Iterable[str]) -> None:
        """Register the named sources under `data_dir` as external tables in the schema."""
        for name in names:
            path = source_path(data_dir, name)
            catalog.replace_external_table(
                self.spark, self._qualified(name), [path], SOURCE_TABLES[name]
            )

    def load_zones(self, csv_path: str) -> None:
        """Overwrite the zone lookup table from its seed CSV file."""
        Table(self.spark, self._qualified(ZONE_SEED)).replace(
            read_seed(self.spark, csv_path, ZONE_LOOKUP_COLUMNS)
        )

    def select(self, *names: str, ancestors: bool = False) -> list[Model]:
        """Return the named models (all by default) in build order, including upstream models if `ancestors` is set."""
        selected = set(names or self.models)
        if unknown := selected - set(self.models):
            raise ValueError(f"no such models: {sorted(unknown)}")
        for model in reversed(self.models.values()):
            if ancestors and model.name in selected:
                selected.update(model.inputs)
        return [model for model in self.models.values() if model.name in selected]

    def read(self, name: str) -> DataFrame:
        """Read a source or a built model."""
        model = self.models.get(name)
        if model and model.materialized == "ephemeral":
            return model.define(*map(self.read, model.inputs))
        return self.spark.table(self._qualified(name)).drop(
            *(model.layout.partition_columns if model else ())
        )

    def table(self, name: str) -> Table:
        """Return the `Table` of a materialized model, for reading individual partitions."""
        return Table(self.spark, self._qualified(name), self.models[name].layout)

    def materialize(self, model: Model) -> None:
        """Create or replace one model. A table is published under its name only after it is fully written."""
        name = self._qualified(model.name)
        if model.materialized == "view":
            query = model.define(*map(self._qualified, model.inputs))
            catalog.replace_view(
                self.spark,
                name,
                f"{query} LIMIT {TEST_RUN_ROWS}" if self.test_run else query,
            )
        elif model.materialized == "table":
            self.table(model.name).replace(model.define(*map(self.read, model.inputs)))

    def materialize_from(self, data_dir: str, *names: str) -> None:
        """Create or replace the named models and their upstream dependencies from the sources in `data_dir`."""
        models = self.select(*names, ancestors=True)
        self.attach_sources(
            data_dir,
            {name for model in models for name in model.inputs} - set(self.models),
        )
        for model in models:
            self.materialize(model)

    def test(self, models: Sequence[Model]) -> list[CheckResult]:
        """Run the data tests of built models. A view shared by several of them is shuffled only once."""
        tested_models = [model for model in models if model.tests]
        tables = [(self.read(model.name), model.tests) for model in tested_models]
        counts = count_failures_for_tables(tables, self._parents(tested_models))
        return [
            result
            for model, (_, failures) in zip(tested_models, counts, strict=True)
            for result in _build_check_results(model, failures)
        ]

    def run_query_tests(
        self, tests: Sequence[QueryTest] = QUERY_TESTS
    ) -> list[QueryTestResult]:
        """Run SQL query tests against built models and return one result per test."""
        results = []
        for test in tests:
            inputs = {
                name: self.read(name)
                for _, name, _, _ in Formatter().parse(test.sql)
                if name
            }
            failing_rows = self.spark.sql(test.sql, **inputs).count()
            results.append(
                QueryTestResult(
                    test.name,
                    test.severity,
                    failing_rows,
                    test.severity if failing_rows else "pass",
                )
            )
            log.log(
                logging.WARNING if failing_rows else logging.INFO, "%s", results[-1]
            )
        return results

    def build(self, models: Sequence[Model]) -> list[BuildResult]:
        """Materialize and test each model in order, skipping models downstream of a failed error-severity test.

        A view with both tests and downstream models is computed once and cached until the build ends.
        """
        results, blocked = [], set()
        with ExitStack() as cached_views:
            for model in models:
                if blocked.intersection(model.inputs):
                    results.append(
                        BuildResult(model.name, model.materialized, "skipped", None)
                    )
                else:
                    self.materialize(model)
                    has_dependents = any(model.name in other.inputs for other in models)
                    if model.materialized == "view" and model.tests and has_dependents:
                        cached_views.enter_context(cached(self.read(model.name)))
                    results.append(self._tested(model))
                if results[-1].status in ("error", "skipped"):
                    blocked.add(model.name)
        return results

    def _tested(self, model: Model) -> BuildResult:
        row_count, failures = count_failures(
            self.read(model.name), model.tests, self._parents([model])
        )
        status = max(
            (result.status for result in _build_check_results(model, failures)),
            key=_STATUS_ORDER.index,
            default="pass",
        )
        return BuildResult(model.name, model.materialized, status, row_count)

    def _parents(self, models: Sequence[Model]) -> dict[str, DataFrame]:
        names = {
            test.parent
            for model in models
            for test in model.tests
            if isinstance(test, Relationship)
        }
        return {name: self.read(name) for name in names}

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"
