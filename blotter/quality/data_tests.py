"""Declarative column-level tests for models. A test passes if it finds no failing rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from blotter.models.star import StarSchema
from blotter.operators.joins import lookup_join, materialize_for_size_stats
from blotter.session import create_local_df, run_concurrently
from blotter.storage.warehouse import TableName


class DataTestError(RuntimeError):
    """Raised when required data tests fail."""


@dataclass(frozen=True)
class DataTest(ABC):
    """Base class for a test on a single model column."""

    model: TableName
    column: str
    test_type: ClassVar[str]

    def __str__(self) -> str:
        return f"{self.test_type} {self.model.name}.{self.column}"

    @abstractmethod
    def offenders(self, star: StarSchema) -> DataFrame:
        """Return one row per failure."""

    def failures(self, star: StarSchema) -> int:
        return self.offenders(star).count()

    def selectors(self) -> set[str]:
        """Return the selectors that match this test in `select`."""
        return {f"model:{self.model.name}", f"test_type:{self.test_type}"}


@dataclass(frozen=True)
class NotNull(DataTest):
    """Reports one failure per row where the column is null."""

    test_type = "not_null"

    def offenders(self, star: StarSchema) -> DataFrame:
        return star.model(self.model).where(isnull(self.column))


@dataclass(frozen=True)
class Unique(DataTest):
    """Reports one failure per non-null value that occurs more than once."""

    test_type = "unique"

    def offenders(self, star: StarSchema) -> DataFrame:
        return _count_occurrences(star.model(self.model), self.column).where(
            "occurrences > 1"
        )


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    """Reports one failure per distinct non-null value that isn't in `values`."""

    values: tuple[str, ...]
    test_type = "accepted_values"

    def offenders(self, star: StarSchema) -> DataFrame:
        unexpected_df = star.model(self.model).where(
            ~col(self.column).isin(*self.values)
        )
        return _count_occurrences(unexpected_df, self.column)


@dataclass(frozen=True)
class Relationship(DataTest):
    """Reports one failure per row whose non-null foreign key is missing from the parent model."""

    parent: TableName
    parent_column: str
    test_type = "relationships"

    def offenders(self, star: StarSchema) -> DataFrame:
        orphan_keys_df = materialize_for_size_stats(
            self._orphan_keys(star).select(self.column)
        )
        return lookup_join(
            star.model(self.model), orphan_keys_df, [self.column], "inner"
        )

    def failures(self, star: StarSchema) -> int:
        return self._orphan_keys(star).agg(F.sum("occurrences")).first()[0] or 0

    def selectors(self) -> set[str]:
        return super().selectors() | {f"model:{self.parent.name}"}

    def _orphan_keys(self, star: StarSchema) -> DataFrame:
        parent_df = star.model(self.parent).select(
            col(self.parent_column).alias(self.column)
        )
        key_counts_df = _count_occurrences(star.model(self.model), self.column)
        return key_counts_df.join(parent_df, self.column, "left_anti")


@dataclass(frozen=True)
class DataTestResult:
    """The failure count of a single test."""

    failures: int

    @property
    def status(self) -> str:
        return "fail" if self.failures else "pass"


@dataclass(frozen=True)
class DataTestReport:
    """The results of a test run. Use `DataTest.offenders` to get the failing rows."""

    outcomes: dict[DataTest, DataTestResult]

    @property
    def failed(self) -> list[DataTest]:
        """The tests with at least one failure."""
        return [
            test for test, result in self.outcomes.items() if result.status != "pass"
        ]

    @property
    def passed(self) -> bool:
        return not self.failed

    def require_pass(self) -> None:
        if self.failed:
            raise DataTestError(f"Not passed: {', '.join(map(str, self.failed))}")

    def only(self, tests: Sequence[DataTest]) -> DataTestReport:
        return DataTestReport({test: self.outcomes[test] for test in tests})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = (
            (
                test.model.name,
                test.column,
                test.test_type,
                result.failures,
                result.status,
            )
            for test, result in self.outcomes.items()
        )
        test_fields = "model_name string, column_name string, test_type string"
        return create_local_df(
            spark, rows, f"{test_fields}, failures bigint, status string"
        )


def select(tests: Sequence[DataTest], *selectors: str) -> list[DataTest]:
    """The tests that any selector picks, such as 'model:dim_case' or 'test_type:unique'.

    A model's tests include the relationships that point to it. No selector picks every test.
    """
    unmatched = set(selectors).difference(*(test.selectors() for test in tests))
    if unmatched:
        raise ValueError(f"No test is picked by {', '.join(sorted(unmatched))}")
    return [
        test
        for test in tests
        if not selectors or test.selectors().intersection(selectors)
    ]


def run_tests(
    spark: SparkSession, star: StarSchema, tests: Sequence[DataTest]
) -> DataTestReport:
    """Run the tests concurrently; a failure or error in one doesn't block the others.

    Errors are raised after all tests have finished. Not-null tests on the same model share a
    single scan.
    """
    groups: dict[object, list[DataTest]] = defaultdict(list)
    for test in tests:
        groups[test.model if isinstance(test, NotNull) else test].append(test)
    results: dict[DataTest, DataTestResult] = {}
    for group_results in run_concurrently(
        spark, *(partial(_run_test_group, star, group) for group in groups.values())
    ):
        results |= group_results
    return DataTestReport(results).only(tests)


def _run_test_group(
    star: StarSchema, tests: list[DataTest]
) -> dict[DataTest, DataTestResult]:
    if isinstance(tests[0], NotNull):
        null_count_exprs = (f"count_if({test.column} IS NULL)" for test in tests)
        counts = star.model(tests[0].model).selectExpr(*null_count_exprs).first()
    else:
        counts = [test.failures(star) for test in tests]
    return {
        test: DataTestResult(count) for test, count in zip(tests, counts, strict=True)
    }


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
