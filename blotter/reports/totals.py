"""Shared aggregations for incident, arrest and domestic incident totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from blotter.models.fact import MEASURES
from blotter.models.star import StarSchema

TOTAL_COLUMNS = ["incidents", "arrests", "domestic_incidents"]


def sum_measures() -> list[Column]:
    """Return expressions that sum the measures from `StarSchema.facts` into `TOTAL_COLUMNS`."""
    return [
        F.sum(measure).alias(name)
        for measure, name in zip(MEASURES, TOTAL_COLUMNS, strict=True)
    ]


def sum_totals() -> list[Column]:
    """Return expressions that roll up pre-aggregated `TOTAL_COLUMNS` to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def count_staged() -> list[Column]:
    """Return expressions that count staged rows into `TOTAL_COLUMNS`. Null flags count as false."""
    count_exprs = (
        count("*"),
        count_if("was_arrest_made"),
        count_if("is_domestic_violence"),
    )
    return [
        expr.alias(name) for expr, name in zip(count_exprs, TOTAL_COLUMNS, strict=True)
    ]


def aggregate_totals(star: StarSchema, *group_cols: str) -> DataFrame:
    return star.facts(*group_cols).groupBy(*group_cols).agg(*sum_measures())
