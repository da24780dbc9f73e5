"""Anomaly scores for incidents whose values are individually common but rarely co-occur."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, greatest, lit, ln

from blotter.functions.times import day_part
from blotter.jobs import job
from blotter.models.staging import HAS_XY_COORDINATES, read_valid
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize

FEATURE_PAIRS = (
    ("iucr_code", "primary_crime_type"),
    ("primary_crime_type", "location_description"),
    ("primary_crime_type", "day_part"),
    ("primary_crime_type", "district"),
    ("location_description", "day_part"),
    ("location_description", "district"),
    ("beat", "district"),
    ("beat", "ward"),
    ("beat", "community_area"),
    ("district", "map_square"),
)
GRID_CELL_SIZE_FEET = 10_000
# A block's total weight is capped at this multiple of the mean incident count per block.
BLOCK_LIMIT = 3.0

# Additive smoothing for observed and expected counts, so small samples don't produce high scores.
_SMOOTHING = 1.0


def compute_anomaly_scores(valid_df: DataFrame) -> DataFrame:
    """Return each incident with its `unusual_score` and `most_unusual_pair` of features.

    For each of the `FEATURE_PAIRS`, the count of other incidents with the same two values is
    compared with the count expected under independence. The score sums the positive log ratios of
    expected to observed: 0 for a typical incident, and about 3 for one pair that is twenty times
    rarer than expected. Pairs containing a null do not contribute.

    Incidents on high-volume blocks are downweighted according to `BLOCK_LIMIT`. Otherwise such a
    block's location type would appear common citywide and anomalously rare in every other district.
    """
    feature_columns = list(
        dict.fromkeys(name for pair in FEATURE_PAIRS for name in pair)
    )
    grid_cell_sql = ", ".join(
        f"floor({axis}_coordinate / {GRID_CELL_SIZE_FEET})" for axis in "xy"
    )
    derived_columns = {
        "day_part": day_part("incident_datetime"),
        "ward": col("ward").cast("string"),
        "map_square": expr(
            f"if({HAS_XY_COORDINATES}, concat_ws('/', {grid_cell_sql}), NULL)"
        ),
    }
    output_columns = [
        "crime_id",
        "incident_datetime",
        "block_address",
        *feature_columns,
    ]
    incidents_df = materialize(
        valid_df.withColumns(derived_columns).select(*output_columns)
    )
    pair_scores_df = materialize(_score_rare_pairs(_with_weight(incidents_df)))

    joined_df = incidents_df
    for i, (left, right) in enumerate(FEATURE_PAIRS):
        lookup_df = pair_scores_df.where(f"pair_no = {i}").selectExpr(
            f"one AS {left}", f"other AS {right}", f"surprise AS surprise_{i}"
        )
        joined_df = lookup_join(
            joined_df,
            lookup_df,
            [left, right],
            spread_by=["crime_id"],
            skewed_like=incidents_df,
        )
    score_exprs = [f"coalesce(surprise_{i}, 0)" for i in range(len(FEATURE_PAIRS))]
    labels_sql = ", ".join(f"'{left} + {right}'" for left, right in FEATURE_PAIRS)
    argmax_sql = f"CAST(array_position(array({', '.join(score_exprs)}), greatest({', '.join(score_exprs)})) AS INT)"
    scored_df = joined_df.withColumn("unusual_score", expr(" + ".join(score_exprs)))
    return scored_df.selectExpr(
        *incidents_df.columns,
        "unusual_score",
        f"if(unusual_score > 0, elt({argmax_sql}, {labels_sql}), NULL) AS most_unusual_pair",
    )


@job
def unusual_incident_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current extract to surface data entry errors that validation rules miss."""
    return compute_anomaly_scores(read_valid(spark, data_dir))


def _with_weight(incidents_df: DataFrame) -> DataFrame:
    block_counts_df = materialize(
        incidents_df.dropna(subset="block_address").groupBy("block_address").count()
    )
    max_weight = BLOCK_LIMIT * (block_counts_df.agg(avg("count")).first()[0] or 0)
    high_volume_df = block_counts_df.where(col("count") > max_weight)
    weights_df = high_volume_df.select(
        "block_address", (max_weight / col("count")).alias("weight")
    )
    weighted_df = lookup_join(
        incidents_df, weights_df, ["block_address"], spread_by=["crime_id"]
    )
    return weighted_df.fillna(1.0, "weight")


def _score_rare_pairs(incidents_df: DataFrame) -> DataFrame:
    """Score value pairs that are rarer than expected, covering all `FEATURE_PAIRS` in one scan."""
    stack_args = ", ".join(
        f"{i}, {left}, {right}" for i, (left, right) in enumerate(FEATURE_PAIRS)
    )
    stack_sql = f"stack({len(FEATURE_PAIRS)}, {stack_args}) AS (pair_no, one, other)"
    by_pair = (
        incidents_df.selectExpr("weight", stack_sql)
        .dropna()
        .groupBy("pair_no", "one", "other")
    )
    observed_df = materialize(by_pair.agg(F.sum("weight").alias("seen")))
    totals_df = observed_df.groupBy("pair_no").agg(F.sum("seen").alias("in_all"))

    def leave_one_out(weight: Column) -> Column:
        return greatest(weight - 1, lit(0.0))

    left_marginal, right_marginal = (
        leave_one_out(F.sum("seen").over(Window.partitionBy("pair_no", side)))
        for side in ("one", "other")
    )
    expected = left_marginal * right_marginal / col("in_all")
    log_ratio = ln((expected + _SMOOTHING) / (leave_one_out(col("seen")) + _SMOOTHING))
    # The totals are safe to broadcast: there is only one row per entry in `FEATURE_PAIRS`.
    scored_df = observed_df.join(broadcast(totals_df), "pair_no").withColumn(
        "surprise", log_ratio
    )
    return scored_df.where("surprise > 0").drop("seen", "in_all")
