"""Size and freshness metrics for sources and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, when

from blotter import tables
from blotter.functions.parsing import parse_timestamp
from blotter.jobs import job
from blotter.models.cases import case_dimension
from blotter.models.crime_types import OFFENSE_COLUMNS, crime_type_dimension
from blotter.models.dates import date_dimension
from blotter.models.locations import LOCATION, distinct_locations
from blotter.models.staging import read_staged
from blotter.operators.joins import union_all
from blotter.plans.build import Build
from blotter.plans.loading import refresh_raw
from blotter.session import create_local_df, run_concurrently
from blotter.sources.inputs import INCIDENT_SOURCES, PRIOR_EXTRACT, read_input
from blotter.storage.scratch import materialize
from blotter.storage.table import Table
from blotter.storage.warehouse import Warehouse

STAR_LAYERS = ("staging", "dimensions", "facts")
_MEGABYTE = 2**20


def get_table_sizes(
    warehouse: Warehouse, layers: Sequence[str] = ("raw", *STAR_LAYERS)
) -> DataFrame:
    """Return the row count, size in MB and size rank of each table in the layers' namespaces."""
    stored_tables = _list_stored_tables(warehouse, layers)
    sizes_mb = {
        name: (Decimal(table.size_bytes()) / _MEGABYTE).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        for name, table in stored_tables.items()
    }
    largest_first = sorted(stored_tables, key=lambda name: (-sizes_mb[name], name[1]))
    return union_all(
        stored_tables[namespace, name]
        .read()
        .agg(
            lit(namespace).alias("schema_name"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(sizes_mb[namespace, name]).cast("decimal(18,2)").alias("size_mb"),
            lit(rank).alias("size_rank"),
        )
        for rank, (namespace, name) in enumerate(largest_first, start=1)
    )


def get_last_publish_times(
    warehouse: Warehouse, layers: Sequence[str] = STAR_LAYERS
) -> DataFrame:
    """Return the last publish time of each stored table in the layers' namespaces."""
    stored_tables = _list_stored_tables(warehouse, layers)
    rows = [
        (*name, table.manifest().written_at) for name, table in stored_tables.items()
    ]
    df = create_local_df(
        warehouse.spark, rows, "schema_name string, table_name string, at string"
    )
    return df.selectExpr(
        "schema_name", "table_name", "timestamp(at) AS last_published_at"
    )


def count_dimension_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with counts of `added`, `removed`, `changed` and `kept` dimension members.

    A member consists of all rows that share a natural key. Comparisons are null-safe.
    """
    combined_df = old_df.selectExpr("*", "true AS is_old").union(
        new_df.selectExpr("*", "false")
    )
    row_presence_df = combined_df.groupBy(*old_df.columns).agg(
        expr("bool_or(is_old) AS was_there"), expr("bool_or(NOT is_old) AS is_there")
    )
    members_df = row_presence_df.groupBy(*keys).agg(
        expr("bool_or(was_there) AS was_there"),
        expr("bool_or(is_there) AS is_there"),
        expr("bool_and(was_there AND is_there) AS is_same"),
    )
    return members_df.selectExpr(
        "count_if(NOT was_there) AS added",
        "count_if(NOT is_there) AS removed",
        "count_if(was_there AND is_there AND NOT is_same) AS changed",
        "count_if(is_same) AS kept",
    )


def check_freshness(
    sources: Mapping[str, DataFrame],
    as_of: datetime,
    warn_days: int = 7,
    error_days: int = 365,
) -> DataFrame:
    """Return the age and status of each source's latest update at the wall-clock time `as_of`.

    Future-dated updates are counted separately so they can't make a stale source look fresh.
    """
    as_of_sql = f"TIMESTAMP_NTZ'{as_of.isoformat()}'"
    source_stats_df = union_all(
        df.selectExpr(f"{parse_timestamp('updated_on')} AS updated").agg(
            lit(name).alias("source_name"),
            count("*").alias("row_count"),
            expr("count_if(updated IS NULL) AS undated_rows"),
            expr(f"count_if(updated > {as_of_sql}) AS future_rows"),
            expr(
                f"max(updated) FILTER (WHERE updated <= {as_of_sql}) AS newest_update"
            ),
        )
        for name, df in sources.items()
    )
    age = expr(f"datediff(CAST({as_of_sql} AS DATE), CAST(newest_update AS DATE))")
    status = (
        when(age <= warn_days, "pass")
        .when(age <= error_days, "warn")
        .otherwise("error")
    )
    return source_stats_df.withColumns({"age_days": age, "status": status})


@job
def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current extract, build its star schema, and report the size of each table."""
    warehouse = Warehouse.scratch(spark)
    refresh_raw(warehouse, read_input(spark, data_dir))
    Build(warehouse).run()
    return get_table_sizes(warehouse)


@job
def dimension_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dimension's added, removed, changed and unchanged members since the prior extract.

    A location consists only of its natural key, so it never counts as changed, even if its
    surrogate key is reassigned.
    """
    dimensions = {
        tables.DIM_DATE: (lambda _: date_dimension(spark), ["calendar_date"]),
        tables.DIM_CRIME_TYPE: (crime_type_dimension, OFFENSE_COLUMNS),
        tables.DIM_LOCATION: (distinct_locations, LOCATION),
        tables.DIM_CASE: (case_dimension, ["crime_id"]),
    }
    staged_dfs = run_concurrently(
        spark,
        lambda: materialize(read_staged(spark, data_dir, PRIOR_EXTRACT)),
        lambda: materialize(read_staged(spark, data_dir)),
    )
    return union_all(
        count_dimension_changes(*map(build, staged_dfs), keys).selectExpr(
            f"'{name.name}' AS table_name", "*"
        )
        for name, (build, keys) in dimensions.items()
    )


@job
def source_freshness(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Report the freshness of each extract and of the update batches."""
    return check_freshness(
        {name: read_input(spark, data_dir, name) for name in INCIDENT_SOURCES}, at
    )


def _list_stored_tables(
    warehouse: Warehouse, layers: Sequence[str]
) -> dict[tuple[str, str], Table]:
    namespaces = sorted({warehouse.namespaces[layer] for layer in layers})
    stored_tables = {
        (namespace, name): table
        for namespace in namespaces
        for name, table in warehouse.tables_in(namespace).items()
    }
    if not stored_tables:
        raise LookupError(
            f"No table is stored in {', '.join(namespaces)} under {warehouse.root}"
        )
    return stored_tables
