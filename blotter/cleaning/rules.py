"""Label offenses and places from an editable, ordered rule table instead of hard-coded lists.

An 'equals' rule requires an exact match. A 'contains' rule matches a literal substring, ignoring
ASCII case. If several rules match, the lowest rank takes priority, with ties broken by lowest id.
Incomplete rules and unsupported match kinds are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    struct,
    substring,
    when,
)

from blotter.functions.labels import ascii_upper
from blotter.jobs import job
from blotter.models.staging import read_staged
from blotter.operators.grouping import first_per_group
from blotter.operators.joins import lookup_join, materialize_for_size_stats
from blotter.sources.inputs import RULES, read_input

DEFAULT_LABEL = "Other"
MAX_INLINE_RULES = 100

_NGRAM_SIZE = 4
_MATCHED_RULE_SCHEMA = "struct<rule_id: bigint, rule_label: string>"


def label_by_rules(
    df: DataFrame,
    column: str,
    rules_df: DataFrame,
    prefix: str,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add `<prefix>_rule_id` and `<prefix>_label` from the first rule that a text column matches.

    A small rule set is inlined as one CASE expression, which avoids a shuffle and a second scan.
    A larger one stays distributed and is joined to the column's distinct values.
    """
    valid_rules_df = (
        rules_df.where("match_kind IN ('equals', 'contains')")
        .dropna(subset=["match_text", "rule_label"])
        .withColumn("upper_text", ascii_upper("match_text"))
    )
    collected_rules = valid_rules_df.orderBy(*_rule_priority_order()).take(
        max_inline_rules + 1
    )
    if len(collected_rules) <= max_inline_rules:
        matched_df = _match_rules_by_expression(df, column, collected_rules)
    else:
        matched_df = _match_rules_by_join(df, column, valid_rules_df)
    return matched_df.select(
        *df.columns,
        col("winner.rule_id").alias(f"{prefix}_rule_id"),
        coalesce("winner.rule_label", lit(DEFAULT_LABEL)).alias(f"{prefix}_label"),
    )


@job
def classify_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged incident with the matching rule and label for its offense and place."""
    rules_df = read_input(spark, data_dir, RULES)
    df = read_staged(spark, data_dir).select(
        "crime_id", "primary_crime_type", "location_description"
    )
    for target, column, prefix in (
        ("primary_type", "primary_crime_type", "type"),
        ("location_description", "location_description", "place"),
    ):
        df = label_by_rules(
            df, column, rules_df.where(col("target_column") == target), prefix
        )
    return df


def _rule_priority_order() -> list[Column]:
    return [asc_nulls_last("rule_rank"), asc("rule_id")]


def _match_rules_by_expression(
    df: DataFrame, column: str, rules: list[Row]
) -> DataFrame:
    value = col(column)
    upper_value = col("upper_value")
    case_expr = when(lit(False), lit(None).cast(_MATCHED_RULE_SCHEMA))
    for rule in rules:
        is_exact = rule.match_kind == "equals"
        condition = (
            value == rule.match_text
            if is_exact
            else upper_value.contains(rule.upper_text)
        )
        rule_struct = struct(lit(rule.rule_id), lit(rule.rule_label)).cast(
            _MATCHED_RULE_SCHEMA
        )
        case_expr = case_expr.when(condition, rule_struct)
    return df.withColumn("upper_value", ascii_upper(column)).withColumn(
        "winner", case_expr
    )


def _match_rules_by_join(df: DataFrame, column: str, rules_df: DataFrame) -> DataFrame:
    """Match rules with joins, using n-gram blocking to limit the 'contains' candidates.

    A value is compared only with 'contains' rules whose prefix occurs in it.
    """
    values_df = materialize_for_size_stats(df.select(column).dropna().distinct())
    exact_matches_df = values_df.join(
        rules_df.where("match_kind = 'equals'"), col(column) == col("match_text")
    )

    ngrams_expr = (
        "explode(array_distinct(flatten(transform(sequence(1, length(upper_value) + 1), start ->"
        f" transform(sequence(0, {_NGRAM_SIZE}), size -> substr(upper_value, start, size))))))"
    )
    ngrams_df = values_df.withColumn("upper_value", ascii_upper(column)).withColumn(
        "gram", expr(ngrams_expr)
    )
    rule_prefixes_df = rules_df.where("match_kind = 'contains'").withColumn(
        "gram", substring("upper_text", 1, _NGRAM_SIZE)
    )
    candidates_df = lookup_join(
        ngrams_df, rule_prefixes_df, ["gram"], "inner", spread_by=[column]
    )
    substring_matches_df = candidates_df.where(
        "contains(upper_value, upper_text)"
    ).select(*exact_matches_df.columns)

    best_matches_df = first_per_group(
        exact_matches_df.union(substring_matches_df), [column], _rule_priority_order()
    )
    lookup_df = best_matches_df.select(
        column, struct("rule_id", "rule_label").alias("winner")
    )
    return lookup_join(
        df, materialize_for_size_stats(lookup_df), [column], spread_by=df.columns
    )
