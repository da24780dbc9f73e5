"""Impute missing wards and community areas from other incidents on the same block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.jobs import job
from blotter.models.staging import read_staged
from blotter.operators.joins import lookup_join, materialize_for_size_stats

# Maps each area column to the flag column that marks imputed values.
AREA_FILLED_FLAGS = {"ward": "ward_filled", "community_area": "area_filled"}


def get_most_common_areas(staged_df: DataFrame) -> DataFrame:
    """Return each block's most common ward and community area in a single scan.

    Ties resolve to the lowest value.
    """
    counts_df = (
        staged_df.where("block_address IS NOT NULL")
        .groupingSets(
            [("block_address", area) for area in AREA_FILLED_FLAGS],
            "block_address",
            *AREA_FILLED_FLAGS,
        )
        .count()
    )
    mode_exprs = (
        f"(min(struct(-count, {area})) FILTER (WHERE {area} IS NOT NULL)).{area} AS usual_{area}"
        for area in AREA_FILLED_FLAGS
    )
    return counts_df.groupBy("block_address").agg(*map(expr, mode_exprs))


def impute_missing_areas(staged_df: DataFrame) -> DataFrame:
    """Return rows with a missing area, filled with the block's most common value if available."""
    missing_df = staged_df.where(
        " OR ".join(f"{area} IS NULL" for area in AREA_FILLED_FLAGS)
    )
    block_modes_df = materialize_for_size_stats(get_most_common_areas(staged_df))
    return lookup_join(
        missing_df, block_modes_df, ["block_address"], spread_by=["crime_id"]
    ).selectExpr(
        "crime_id",
        "block_address",
        *(f"coalesce({area}, usual_{area}) AS {area}" for area in AREA_FILLED_FLAGS),
        *(
            f"{area} IS NULL AND usual_{area} IS NOT NULL AS {flag}"
            for area, flag in AREA_FILLED_FLAGS.items()
        ),
    )


@job
def fill_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing areas in the current extract so fewer incidents fall under 'Unknown'."""
    return impute_missing_areas(read_staged(spark, data_dir))
