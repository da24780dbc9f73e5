"""Find labels that differ only in case, spacing or punctuation and so duplicate dimension rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, first

from blotter.functions.labels import normalize_label
from blotter.jobs import job
from blotter.models.staging import read_staged
from blotter.operators.grouping import order_by_frequency

LABEL_COLUMNS = (
    "primary_crime_type",
    "crime_description",
    "location_description",
    "block_address",
)


def find_spelling_variants(
    staged_df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map each spelling that has variants in its column to the most frequent variant.

    Spellings are aggregated first, so each is normalized once regardless of its row count.
    """
    spelling_counts_df = (
        staged_df.unpivot([], list(columns), "column_name", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("staged_rows"))
    )
    variant_window = Window.partitionBy("column_name", "folded")
    frequency_window = variant_window.orderBy(
        *order_by_frequency("spelling", "staged_rows")
    )
    variants_df = spelling_counts_df.withColumn(
        "folded", normalize_label("spelling")
    ).withColumns(
        {
            "preferred_spelling": first("spelling").over(frequency_window),
            "variants": count("*").over(variant_window),
        }
    )
    return variants_df.where("variants > 1").drop("folded", "variants")


@job
def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants in the current extract's offense, place and block labels."""
    return find_spelling_variants(read_staged(spark, data_dir))
