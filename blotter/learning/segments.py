"""Cluster beats into segments with similar offense, location and time-of-day distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count_if,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from blotter.functions.labels import zero_pad
from blotter.functions.measures import safe_divide
from blotter.functions.times import DAY_PARTS, day_part
from blotter.jobs import job
from blotter.models import crime_types, locations
from blotter.models.staging import read_valid
from blotter.operators.grouping import order_by_frequency
from blotter.session import create_local_df
from blotter.storage.scratch import materialize

BEAT_WIDTH = 4
# Pseudocount for smoothing toward the citywide distribution, so small beats don't become outliers.
PRIOR_INCIDENTS = 20
# Number of most frequent crime types that get their own feature; the rest are grouped by category.
NUM_TOP_CRIME_TYPES = 20

# An (attribute, value) pair describing an incident.
Feature = tuple[str, str]


def segment_beats(valid_df: DataFrame, segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each beat with its segment, the segment's top feature and its peers' arrest rate.

    Runs k-means on the square roots of the feature shares (Hellinger distance), so rare features
    also contribute. `distance_to_center` measures how typical a beat is of its segment. Beats in
    singleton clusters are reassigned to the nearest larger segment so that they have peers.
    """
    top_crime_types = _get_top_crime_types(valid_df)
    offenses = dict.fromkeys(
        [*top_crime_types, *crime_types.CATEGORIES, crime_types.DEFAULT_CATEGORY]
    )
    features = [
        *(("offense", name) for name in offenses),
        *(
            ("place", name)
            for name in (*locations.CATEGORIES, locations.DEFAULT_CATEGORY)
        ),
        *(("time", name) for name in DAY_PARTS),
    ]
    counts_df = materialize(
        _count_features_by_beat(valid_df, top_crime_types, features).orderBy("beat")
    )
    share_exprs = (f"sum(traits[{i}]) / sum(incidents)" for i in range(len(features)))
    city_shares = [share or 0.0 for share in counts_df.selectExpr(*share_exprs).first()]
    smoothed_total = col("incidents") + PRIOR_INCIDENTS
    sqrt_shares = zip_with(
        "traits",
        lit(city_shares),
        lambda count, share: sqrt((count + PRIOR_INCIDENTS * share) / smoothed_total),
    )
    beats_df = counts_df.withColumn("mix", sqrt_shares).withColumn(
        "features", array_to_vector("mix")
    )

    centers = []
    assigned_df = beats_df.withColumn("prediction", lit(0))
    if any(city_shares):
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        model = KMeans(k=segments, seed=seed, solver="row").fit(beats_df)
        clusters = list(zip(model.clusterCenters(), model.summary.clusterSizes))
        min_cluster_size = min(2, max(size for _, size in clusters))
        centers = [
            center.tolist() for center, size in clusters if size >= min_cluster_size
        ]
        distances = transform(lit(centers), _distance_to)
        nearest_index = array_position(distances, array_min(distances)) - 1
        assigned_df = beats_df.withColumn("prediction", nearest_index.cast("int"))
    segments_df = create_local_df(
        valid_df.sparkSession,
        [
            (i, center, _get_distinguishing_feature(center, city_shares, features))
            for i, center in enumerate(centers)
        ],
        "prediction int, center array<double>, segment_trait string",
    )

    segment_window = Window.partitionBy("prediction")
    peer_totals = (
        F.sum(name).over(segment_window) - col(name)
        for name in ("arrests", "incidents")
    )
    return assigned_df.join(segments_df, "prediction").select(
        "beat",
        (col("prediction") + 1).alias("segment_no"),
        "segment_trait",
        F.count("*").over(segment_window).alias("segment_beats"),
        "incidents",
        safe_divide("arrests", "incidents").alias("arrest_rate"),
        safe_divide(*peer_totals).alias("peer_arrest_rate"),
        _distance_to(col("center")).alias("distance_to_center"),
    )


@job
def beat_offense_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the beats in the current extract for peer comparison."""
    return segment_beats(read_valid(spark, data_dir))


def _get_top_crime_types(valid_df: DataFrame) -> list[str]:
    counts_df = valid_df.groupBy("primary_crime_type").count()
    top_rows = counts_df.orderBy(
        *order_by_frequency("primary_crime_type", "count")
    ).take(NUM_TOP_CRIME_TYPES)
    return [name for name, _ in top_rows]


def _count_features_by_beat(
    valid_df: DataFrame, top_crime_types: list[str], features: list[Feature]
) -> DataFrame:
    top_type = when(
        col("primary_crime_type").isin(top_crime_types), col("primary_crime_type")
    )
    categorized_df = valid_df.where("beat IS NOT NULL").select(
        zero_pad("beat", BEAT_WIDTH).alias("beat"),
        top_type.otherwise(crime_types.crime_category()).alias("offense"),
        locations.location_category().alias("place"),
        day_part("incident_datetime").alias("time"),
        "was_arrest_made",
    )
    return categorized_df.groupBy("beat").agg(
        F.count("*").alias("incidents"),
        count_if("was_arrest_made").alias("arrests"),
        array(
            *(count_if(col(attribute) == value) for attribute, value in features)
        ).alias("traits"),
    )


def _distance_to(center: Column) -> Column:
    squared_diffs = zip_with("mix", center, lambda x, y: F.pow(x - y, 2))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _get_distinguishing_feature(
    center: list[float], city_shares: list[float], features: list[Feature]
) -> str:
    """Return the segment's most overrepresented feature relative to the citywide distribution."""
    excess = [
        sqrt_share - share**0.5
        for sqrt_share, share in zip(center, city_shares, strict=True)
    ]
    return ": ".join(features[excess.index(max(excess))])
