"""Cluster incident locations as a data-driven alternative to the districts.

Runs k-means over the distinct points, weighted by incident count. Centers are initialized from the
centroids of the busiest districts, which MLlib's KMeans does not support. No iteration increases
the cost, so the resulting clusters never fit worse than the districts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from blotter.jobs import job
from blotter.models.staging import HAS_XY_COORDINATES, read_valid
from blotter.operators.grouping import order_by_frequency
from blotter.storage.scratch import materialize

MIN_IMPROVEMENT = 0.005

Point = tuple[float, float]

_CENTROID_EXPRS = (
    "sum(weight * x) / sum(weight) AS mean_x",
    "sum(weight * y) / sum(weight) AS mean_y",
)


def fit_cluster_centers(
    valid_df: DataFrame, k: int, min_improvement: float = MIN_IMPROVEMENT
) -> DataFrame:
    """Return `k` centers, numbered west to east, with incident counts and summed squared distances.

    Clusters are never empty, so fewer are returned if there are fewer than `k` distinct points.
    There is no iteration limit: fitting stops when the relative cost reduction is at most
    `min_improvement`, which is guaranteed to happen.
    """
    if not 0 < min_improvement < 1:
        raise ValueError("The least gain is a share between 0 and 1")
    coordinates_df = valid_df.where(HAS_XY_COORDINATES).selectExpr(
        "district",
        "CAST(x_coordinate AS DOUBLE) AS x",
        "CAST(y_coordinate AS DOUBLE) AS y",
    )
    points_df = materialize(
        coordinates_df.groupBy("district", "x", "y").agg(F.count("*").alias("weight"))
    )
    centers = _refine_centers(
        points_df,
        _get_district_centroids(points_df, k) or [(0.0, 0.0)],
        k,
        min_improvement,
    )
    return (
        _assign_nearest_center(points_df, centers)
        .groupBy("center_no", "center_x", "center_y")
        .agg(
            F.sum("weight").alias("incidents"), F.sum("cost").alias("squared_distance")
        )
    )


@job
def incident_centers(spark: SparkSession, data_dir: str, count: int = 24) -> DataFrame:
    """Fit cluster centers to the incidents in the current extract that have coordinates."""
    return fit_cluster_centers(read_valid(spark, data_dir), count)


def _get_district_centroids(points_df: DataFrame, k: int) -> list[Point]:
    by_district = points_df.dropna(subset="district").groupBy("district")
    centroids_df = by_district.agg(
        F.sum("weight").alias("incidents"), *map(expr, _CENTROID_EXPRS)
    )
    top_districts = centroids_df.orderBy(
        *order_by_frequency("district", "incidents")
    ).take(k)
    return [(district.mean_x, district.mean_y) for district in top_districts]


def _refine_centers(
    points_df: DataFrame, centers: list[Point], k: int, min_improvement: float
) -> list[Point]:
    """Run Lloyd's algorithm, splitting the highest-cost clusters while there are fewer than `k`."""
    previous_cost = math.inf
    while True:
        by_center = _assign_nearest_center(points_df, centers).groupBy(
            "center_x", "center_y"
        )
        agg_exprs = [F.sum("cost").alias("cost"), *map(expr, _CENTROID_EXPRS)]
        if len(centers) < k:
            agg_exprs += [
                expr("max(struct(cost, x, y)) AS outlier"),
                expr("min(x) < max(x) OR min(y) < max(y) AS can_split"),
            ]
        clusters = by_center.agg(*agg_exprs).collect()
        cost = sum(c.cost for c in clusters)

        new_centers = []
        if len(centers) < k:
            splittable = sorted(
                (c for c in clusters if c.can_split), key=lambda c: -c.cost
            )
            new_centers = [
                (c.outlier.x, c.outlier.y) for c in splittable[: k - len(clusters)]
            ]
            if not new_centers:
                return [(c.outlier.x, c.outlier.y) for c in clusters] or centers
        elif len(clusters) == k and cost >= (1 - min_improvement) * previous_cost:
            return centers
        centers = [(c.mean_x, c.mean_y) for c in clusters] + new_centers
        previous_cost = cost


def _assign_nearest_center(points_df: DataFrame, centers: list[Point]) -> DataFrame:
    """Add each point's nearest center and weighted `cost`, breaking ties by lowest `center_no`."""
    sorted_centers = sorted(set(centers))
    distances_sql = ", ".join(
        f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in sorted_centers
    )
    xs, ys = (
        ", ".join(f"{value!r}D" for value in axis)
        for axis in zip(*sorted_centers, strict=True)
    )
    assigned_df = points_df.selectExpr(
        "*", f"array({distances_sql}) AS distances"
    ).selectExpr(
        "*", "CAST(array_position(distances, array_min(distances)) AS INT) AS center_no"
    )
    return assigned_df.selectExpr(
        "*",
        f"element_at(array({xs}), center_no) AS center_x",
        f"element_at(array({ys}), center_no) AS center_y",
        "weight * element_at(distances, center_no) AS cost",
    )
