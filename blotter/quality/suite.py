"""The warehouse's data test suite and detailed failure reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from blotter.jobs import job
from blotter.models.crime_types import CATEGORIES
from blotter.models.staging import QUALITY_FLAGS
from blotter.models.star import DerivedStarSchema, PublishedStarSchema, StarSchema
from blotter.operators.joins import get_input_file_bytes, union_all
from blotter.operators.sizing import small_tasks
from blotter.plans.build import build_scratch_warehouse
from blotter.quality.data_tests import (
    AcceptedValues,
    NotNull,
    Relationship,
    DataTestReport,
    Unique,
    run_tests,
    select,
)
from blotter.session import create_local_df
from blotter.storage.scratch import materialize, passing_steps
from blotter.storage.warehouse import TableName, Warehouse
from blotter.tables import (
    DIM_CASE,
    DIM_CRIME_TYPE,
    DIM_DATE,
    DIM_LOCATION,
    FACT,
    STAGED,
    TEST_RESULTS,
)

# Non-nullable columns per model. The first is the primary key and must also be unique.
REQUIRED_COLUMNS = {
    STAGED: ("crime_id", "case_number", "incident_datetime", "primary_crime_type"),
    DIM_DATE: ("date_key", "calendar_date"),
    DIM_CRIME_TYPE: ("crime_type_key", "iucr_code"),
    DIM_LOCATION: ("location_key",),
    DIM_CASE: ("case_key", "case_number"),
    FACT: ("incident_key", "incident_date_key", "incident_count"),
}
UNIQUE_KEY_TESTS = [
    Unique(model, columns[0]) for model, columns in REQUIRED_COLUMNS.items()
]

ACCEPTED_FLAGS_TEST = AcceptedValues(STAGED, "data_quality_flag", QUALITY_FLAGS)
ACCEPTED_CRIME_TYPES_TEST = AcceptedValues(
    STAGED, "primary_crime_type", sum(CATEGORIES.values(), ())
)

DATE_KEY_TEST = Relationship(FACT, "incident_date_key", DIM_DATE, "date_key")
CRIME_TYPE_KEY_TEST = Relationship(
    FACT, "crime_type_key", DIM_CRIME_TYPE, "crime_type_key"
)
LOCATION_KEY_TEST = Relationship(FACT, "location_key", DIM_LOCATION, "location_key")
CASE_KEY_TEST = Relationship(FACT, "case_key", DIM_CASE, "case_key")
FOREIGN_KEY_TESTS = [
    DATE_KEY_TEST,
    CRIME_TYPE_KEY_TEST,
    LOCATION_KEY_TEST,
    CASE_KEY_TEST,
]

# The tests that run after every build.
DECLARED_TESTS = [
    *(
        NotNull(model, name)
        for model, columns in REQUIRED_COLUMNS.items()
        for name in columns
    ),
    *UNIQUE_KEY_TESTS,
    ACCEPTED_FLAGS_TEST,
    DATE_KEY_TEST,
    CRIME_TYPE_KEY_TEST,
]

_log = logging.getLogger(__name__)


def check_warehouse(warehouse: Warehouse, *selectors: str) -> DataTestReport:
    """Run all or selected declared tests and publish the results. See `DataTestReport.passed`."""
    spark = warehouse.spark
    tests = select(DECLARED_TESTS, *selectors)
    # Staging is a view, so materialize the tested columns to avoid reparsing them for each test.
    staged_columns = sorted({test.column for test in tests if test.model == STAGED})
    with passing_steps(spark):
        staged_df = (
            materialize(warehouse.read(STAGED).select(*staged_columns))
            if staged_columns
            else None
        )
        sizes = [
            warehouse.table(model).size_bytes()
            for model in {test.model for test in tests}
        ]
        with small_tasks(
            spark, max(*sizes, get_input_file_bytes(staged_df) if staged_columns else 0)
        ):
            report = run_tests(spark, PublishedStarSchema(warehouse, staged_df), tests)
    warehouse.publish(TEST_RESULTS, report.to_frame(spark))
    if not report.passed:
        _log.warning(
            "%d of %d data tests didn't pass", len(report.failed), len(report.outcomes)
        )
    return report


def find_null_violations(star: StarSchema) -> DataFrame:
    """Return the incidents that fail not-null tests, one row per model row and null column."""

    def find_model_violations(model: TableName) -> DataFrame:
        columns = REQUIRED_COLUMNS[model]
        null_name_exprs = ", ".join(
            f"if({name} IS NULL, '{name}', NULL)" for name in columns
        )
        # No tested fact column is a location key, so location surrogate keys aren't generated.
        selected_columns = [*columns, "crime_id", "case_number"]
        model_df = (
            star.fact_rows(*selected_columns) if model == FACT else star.model(model)
        )
        violations_df = model_df.where(
            " OR ".join(f"{name} IS NULL" for name in columns)
        )
        return violations_df.selectExpr(
            f"'{model.name}' AS model_name",
            f"explode(array_compact(array({null_name_exprs}))) AS column_name",
            "crime_id",
            "case_number",
        )

    return union_all(map(find_model_violations, (STAGED, DIM_CASE, FACT)))


def find_duplicate_keys(star: StarSchema) -> DataFrame:
    """Return the key values that fail uniqueness tests, with their occurrence counts."""
    with _use_small_tasks(star):
        duplicates_df = union_all(
            test.offenders(star).selectExpr(
                f"'{test.model.name}' AS model_name",
                f"'{test.column}' AS column_name",
                f"CAST({test.column} AS STRING) AS key_value",
                "occurrences",
            )
            for test in UNIQUE_KEY_TESTS
        )
        return materialize(duplicates_df)


def find_unexpected_values(star: StarSchema) -> DataFrame:
    """Return unknown quality flags and crime types that aren't mapped to a category."""
    return union_all(
        test.offenders(star).selectExpr(
            f"'{test.column}' AS column_name",
            f"{test.column} AS found_value",
            "occurrences",
        )
        for test in (ACCEPTED_FLAGS_TEST, ACCEPTED_CRIME_TYPES_TEST)
    )


def foreign_key_health(star: StarSchema) -> DataFrame:
    """Count null, orphaned and unused keys for each of the fact table's four dimensions.

    The fact table is scanned once. Its keys are matched to dimension keys with an aggregation
    instead of a join, which avoids skew from hot keys.
    """
    with _use_small_tasks(star):
        return materialize(_summarize_foreign_keys(star))


def _summarize_foreign_keys(star: StarSchema) -> DataFrame:
    fact_df = star.model(FACT)
    stack_args = (
        f"'{test.column}', CAST({test.column} AS STRING)" for test in FOREIGN_KEY_TESTS
    )
    fact_keys_df = fact_df.selectExpr(
        f"stack({len(FOREIGN_KEY_TESTS)}, {', '.join(stack_args)}) AS (column_name, key)",
        "true AS in_fact",
    )
    dimension_key_dfs = (
        star.model(test.parent).selectExpr(
            f"'{test.column}' AS column_name",
            f"CAST({test.parent_column} AS STRING) AS key",
            "false AS in_fact",
        )
        for test in FOREIGN_KEY_TESTS
    )
    counts_df = (
        union_all([fact_keys_df, *dimension_key_dfs])
        .groupBy("column_name", "key")
        .agg(expr("count_if(in_fact) AS uses"), expr("bool_and(in_fact) AS is_missing"))
        .groupBy("column_name")
        .agg(
            expr("sum(uses) FILTER (WHERE key IS NULL) AS null_rows"),
            expr(
                "sum(uses) FILTER (WHERE key IS NOT NULL AND is_missing) AS orphan_rows"
            ),
            expr("count_if(key IS NOT NULL AND is_missing) AS orphan_keys"),
            expr("count_if(uses = 0) AS unused_keys"),
        )
    )
    foreign_keys = [(test.column, test.parent.name) for test in FOREIGN_KEY_TESTS]
    foreign_keys_df = create_local_df(
        fact_df.sparkSession, foreign_keys, "column_name string, dimension_name string"
    )
    summary_df = foreign_keys_df.join(counts_df, "column_name", "left").fillna(0)
    return summary_df.withColumn("status", expr("if(orphan_rows = 0, 'pass', 'fail')"))


@job
def run_data_tests(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Build the warehouse from the current extract, run all declared tests, and return the results.

    If `must_pass` is set, any failure raises a `DataTestError` after all tests have run.
    """
    warehouse = build_scratch_warehouse(spark, data_dir)
    report = check_warehouse(warehouse)
    if must_pass:
        report.require_pass()
    return warehouse.read(TEST_RESULTS)


@job
def run_selected_tests(
    spark: SparkSession,
    data_dir: str,
    selectors: Sequence[str] = ("model:dim_crime_type", "test_type:unique"),
) -> DataFrame:
    """Run each selected test once and report its result under every matching selector."""
    star = DerivedStarSchema.parse_once(spark, data_dir)
    with _use_small_tasks(star):
        report = run_tests(spark, star, select(DECLARED_TESTS, *selectors))
    return union_all(
        report.only(select(DECLARED_TESTS, selector))
        .to_frame(spark)
        .select(lit(selector).alias("selector"), "*")
        for selector in selectors
    )


@job
def check_not_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current extract's rows that fail a not-null test and need an upstream fix."""
    return find_null_violations(DerivedStarSchema.read(spark, data_dir))


@job
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the current extract's models."""
    return find_duplicate_keys(DerivedStarSchema.parse_once(spark, data_dir))


@job
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current extract's values that fail an accepted-values test."""
    return find_unexpected_values(DerivedStarSchema.read(spark, data_dir))


@job
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all four foreign keys of the current extract's fact table."""
    return foreign_key_health(DerivedStarSchema.parse_once(spark, data_dir))


def _use_small_tasks(star: StarSchema) -> AbstractContextManager[None]:
    """Limit task size: most keys are unique, so counting them holds nearly one entry per row."""
    staged_df = star.model(STAGED)
    return small_tasks(staged_df.sparkSession, get_input_file_bytes(staged_df))
