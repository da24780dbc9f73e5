"""Map abbreviated, renamed and reworded offense labels to one current offense.

Offense codes are stable across wording changes, so labels that share a code are treated as one
offense. Its current type and description are the ones used by recent incidents. The type renames
and old wordings inferred from coded labels are then applied to labels without a code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    nullif,
)

from blotter.functions.labels import first_match, normalize_label, zero_pad
from blotter.jobs import job
from blotter.models.crime_types import OFFENSE_COLUMNS, crime_category
from blotter.models.dates import LAST_DAY
from blotter.models.staging import read_staged
from blotter.operators.grouping import first_per_group
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize

CODE_WIDTH = 4
# Row weights grow by this factor each year, so a new wording becomes current within its first year.
YEARLY_WEIGHT_GROWTH = 3


def conform_offenses(staged_df: DataFrame) -> DataFrame:
    """Return one row per distinct label with its current offense, category and match method.

    `matched_by` is 'code', 'wording' (no code, but the wording maps to exactly one code),
    'type' (only the crime type could be conformed) or 'nothing'.
    """
    labels_df = materialize(_aggregate_labels(staged_df))
    coded_df = labels_df.where("code IS NOT NULL")
    code_types_df = _get_current_labels(
        coded_df, "primary_crime_type", "type_key"
    ).toDF("code", "code_type")
    descriptions_df = _get_current_labels(coded_df, "crime_description", "wording_key")

    # Map each type to the current type of its codes, choosing the one that covers the most rows.
    grouped_types = _join_lookup(coded_df, code_types_df, "code").groupBy(
        "type_key", "code_type"
    )
    type_renames_df = first_per_group(
        grouped_types.agg(F.sum("staged_rows").alias("rows")),
        ["type_key"],
        [desc("rows"), "code_type"],
    ).selectExpr("type_key", "code_type AS renamed_type")

    wording_codes_df = coded_df.groupBy("type_key", "wording_key").agg(
        expr("if(min(code) = max(code), min(code), NULL) AS worded_code")
    )
    match_keys = {"code": "code", "wording": "worded_code", "type": "type_key"}
    matched_by = first_match(
        {method: f"{key} IS NOT NULL" for method, key in match_keys.items()}, "nothing"
    )
    matched_df = _join_lookup(
        labels_df, wording_codes_df, "type_key", "wording_key"
    ).withColumns({"matched_by": matched_by, "code": coalesce("code", "worded_code")})
    with_type_df = _join_lookup(matched_df, code_types_df, "code").withColumn(
        "type_key", coalesce(normalize_label("code_type"), "type_key")
    )
    with_description_df = _join_lookup(
        with_type_df, descriptions_df.toDF("code", "current_description"), "code"
    )
    conformed_df = _join_lookup(
        with_description_df, type_renames_df, "type_key"
    ).withColumn("current_crime_type", coalesce("renamed_type", "primary_crime_type"))
    return conformed_df.select(
        *OFFENSE_COLUMNS,
        "staged_rows",
        col("code").alias("current_iucr_code"),
        "current_crime_type",
        coalesce("current_description", "crime_description").alias(
            "current_description"
        ),
        crime_category("current_crime_type").alias("crime_category"),
        "matched_by",
    )


@job
def conform_reworded_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the current extract's offense labels to keep trends and categories consistent."""
    return conform_offenses(read_staged(spark, data_dir))


def _aggregate_labels(staged_df: DataFrame) -> DataFrame:
    """Return distinct labels with row counts, recency-weighted votes and normalized join keys."""
    # Use the earlier of a row's two years so that one mistyped year can't inflate its weight.
    age_expr = (
        f"{LAST_DAY.year} - least(incident_year, year(incident_date), {LAST_DAY.year})"
    )
    labels_df = staged_df.groupBy(*OFFENSE_COLUMNS).agg(
        count("*").alias("staged_rows"),
        expr(
            f"sum(CAST(pow({YEARLY_WEIGHT_GROWTH}, -({age_expr})) AS DECIMAL(18,15))) AS votes"
        ),
    )
    code, type_key, wording_key = (
        nullif(normalize_label(column), lit("")) for column in OFFENSE_COLUMNS
    )
    return labels_df.withColumns(
        {
            "code": zero_pad(code, CODE_WIDTH),
            "type_key": type_key,
            "wording_key": wording_key,
        }
    )


def _get_current_labels(coded_df: DataFrame, column: str, key: str) -> DataFrame:
    """Return each code's current value of `column`. Values seen in only one row rank last."""
    grouped_labels = coded_df.where(isnotnull(key)).groupBy("code", column)
    scores_df = grouped_labels.agg(
        expr("sum(staged_rows) > 1 AS is_shared"), F.sum("votes").alias("votes")
    )
    order_by = [desc("is_shared"), desc("votes"), column]
    return first_per_group(scores_df, ["code"], order_by).select("code", column)


def _join_lookup(labels_df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    return lookup_join(labels_df, lookup_df, keys, spread_by=OFFENSE_COLUMNS)
