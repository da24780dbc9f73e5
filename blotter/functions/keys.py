"""Deterministic keys derived only from a row's values, so they are stable across rebuilds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Replaces nulls before hashing. SQL warehouses use the same string, which keeps keys compatible.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the values, cast to strings and joined with '-'."""
    parts = ", ".join(
        f"coalesce(CAST({name} AS STRING), '{NULL_PLACEHOLDER}')" for name in columns
    )
    return expr(f"md5(concat_ws('-', {parts}))")


def date_key(column: str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")
