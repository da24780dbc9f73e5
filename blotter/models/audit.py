"""Audit timestamp columns that record when dimension and fact rows were built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

CREATED_AT = "created_at"
FACT_CREATED_AT = "fact_created_at"


def with_audit_timestamp(df: DataFrame, column: str = CREATED_AT) -> DataFrame:
    return df.withColumn(column, current_timestamp())
