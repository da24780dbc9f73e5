"""Audits that reconcile an extract's row counts and diagnose data test failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from blotter.functions.labels import first_match
from blotter.functions.parsing import is_time
from blotter.jobs import job
from blotter.models.dates import IN_CALENDAR
from blotter.models.staging import (
    FIRST_YEAR,
    QUALITY_FLAGS,
    STAGED_COLUMNS,
    VALID,
    read_staged,
    stage,
)
from blotter.models.star import DerivedStarSchema
from blotter.operators.joins import union_all
from blotter.session import create_local_df
from blotter.sources.inputs import read_input

# The predicate under which a staged row violates each rule. A null result is not a violation.
BUSINESS_RULES = {
    "year_mismatch": "incident_year != year(incident_date)",
    "updated_before_incident": "last_updated_at < incident_datetime",
    "outside_calendar": f"NOT ({IN_CALENDAR})",
    "half_coordinates": "(coalesce(latitude, 0) = 0) != (coalesce(longitude, 0) = 0)",
}

# Reasons a raw row is excluded from the fact table; the first match takes precedence.
_DROP_CONDITIONS = {
    "no_id": "id IS NULL",
    "no_year": f"{STAGED_COLUMNS['incident_year']} IS NULL",
    f"before_{FIRST_YEAR}": f"{STAGED_COLUMNS['incident_year']} < {FIRST_YEAR}",
    "unreadable_date": f"NOT {is_time('date_text')}",
    "not_valid": f"{STAGED_COLUMNS['data_quality_flag']} != '{VALID}'",
}


def row_account(raw_df: DataFrame) -> DataFrame:
    """Return a one-row raw-to-fact reconciliation of dropped, flagged, valid and fan-out rows."""
    outcome = first_match(_DROP_CONDITIONS, "valid_rows")
    fact_df = DerivedStarSchema(stage(raw_df)).facts()
    outcomes_df = raw_df.select(
        outcome.alias("fate"), lit(1).alias("rows")
    ).unionByName(fact_df.selectExpr("'fact_rows' AS fate", "incident_count AS rows"))
    outcome_names = [*_DROP_CONDITIONS, "valid_rows"]
    totals_df = outcomes_df.selectExpr(
        *(
            f"coalesce(sum(rows) FILTER (WHERE fate = '{name}'), 0) AS {name}"
            for name in [*outcome_names, "fact_rows"]
        )
    )
    return totals_df.selectExpr(
        f"{' + '.join(outcome_names)} AS raw_rows",
        *outcome_names,
        "not_valid + valid_rows AS staged_rows",
        "fact_rows",
        "fact_rows - valid_rows AS extra_fact_rows",
    )


def compute_flag_distribution(staged_df: DataFrame) -> DataFrame:
    """Return the count and share of each quality flag per year, including zero counts."""
    count_exprs = (
        f"'{flag}', count_if(data_quality_flag = '{flag}')" for flag in QUALITY_FLAGS
    )
    yearly_df = staged_df.groupBy("incident_year").agg(
        count("*").alias("year_rows"), expr(f"map({', '.join(count_exprs)}) AS counts")
    )
    flags_df = yearly_df.selectExpr(
        "*", "explode(counts) AS (data_quality_flag, row_count)"
    )
    return flags_df.selectExpr(
        "incident_year",
        "data_quality_flag",
        "row_count",
        "row_count / year_rows AS share_of_year",
    )


def find_rule_violations(staged_df: DataFrame) -> DataFrame:
    """Return one row per staged row and violated rule in `BUSINESS_RULES`."""
    rule_exprs = ", ".join(
        f"if({sql}, '{name}', NULL)" for name, sql in BUSINESS_RULES.items()
    )
    return staged_df.selectExpr(
        f"explode(array({rule_exprs})) AS rule_name",
        "crime_id",
        "case_number",
        "incident_datetime",
    ).where("rule_name IS NOT NULL")


def find_fanout_causes(staged_df: DataFrame) -> DataFrame:
    """Return ids with multiple fact rows and the cause: duplicates, location fan-out or both."""
    fact_df = DerivedStarSchema(staged_df).facts("crime_id", "location_set_size")
    id_counts_df = fact_df.groupBy("crime_id").agg(
        F.sum("incident_count").alias("fact_rows"),
        count("*").alias("valid_rows"),
        F.max("location_set_size").alias("max_location_matches"),
    )
    causes = {"location": "valid_rows = 1", "repeated_id": "valid_rows = fact_rows"}
    return id_counts_df.where("fact_rows > 1").withColumn(
        "cause", first_match(causes, "both")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, empty and distinct counts, max length and mode.

    A single scan computes value counts for all columns, and every metric is derived exactly from
    those counts.
    """
    string_df = df.selectExpr(
        *(f"CAST(`{name}` AS STRING) AS `{name}`" for name in df.columns)
    )
    by_value = string_df.unpivot([], None, "column_name", "value").groupBy(
        "column_name", "value"
    )
    zero_counts = [(name, 0) for name in df.columns]
    defaults_df = create_local_df(
        df.sparkSession, zero_counts, "column_name string, count bigint"
    )
    by_column = union_all([by_value.count(), defaults_df]).groupBy("column_name")
    profile_df = by_column.agg(
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("sum(if(value = '', count, 0)) AS empty_count"),
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
        expr(
            "min(struct(-count AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    mode_columns = {
        "top_value": col("top.value"),
        "top_count": expr("coalesce(-top.rank, 0)"),
    }
    return profile_df.withColumns(mode_columns).drop("top")


@job
def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the current extract and the fact table."""
    return row_account(read_input(spark, data_dir))


@job
def quality_flags_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of the current extract's staged rows by year."""
    return compute_flag_distribution(read_staged(spark, data_dir))


@job
def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged incidents with inconsistent fields or dates outside the date dimension."""
    return find_rule_violations(read_staged(spark, data_dir))


@job
def fact_fanout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per id, why the current extract's fact table fails its uniqueness test."""
    return find_fanout_causes(read_staged(spark, data_dir))


@job
def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current extract's columns before any transformation."""
    return profile_columns(read_input(spark, data_dir))
