"""Near repeats: incidents of the same type that occur close together in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from blotter.jobs import job
from blotter.models.staging import HAS_XY_COORDINATES, read_valid
from blotter.operators.components import with_component_totals
from blotter.operators.joins import lookup_join, union_all
from blotter.operators.proximity import SITE_COLUMNS, ProximityJoin
from blotter.storage.scratch import materialize

EVENT_COLUMNS = [
    "crime_id",
    "primary_crime_type",
    "incident_date",
    "x_coordinate",
    "y_coordinate",
]

# Coordinates have nine decimal places, so this scales them to integers and keeps distances exact.
_UNITS_PER_FOOT = 10**9


def count_precursors(
    valid_df: DataFrame, radius_feet: int = 500, days: int = 14
) -> DataFrame:
    """For each distinct event, count same-type events within `radius_feet`, 1 to `days` days earlier."""
    events, sites = _build_events_and_sites(valid_df)
    prior_neighbors = (
        ProximityJoin(radius_feet * _UNITS_PER_FOOT, days)
        .neighbors(sites)
        .where("near_day < day")
    )
    location_window = (
        Window.partitionBy("kind", "x", "y").orderBy("day").rangeBetween(-days, -1)
    )
    same_location = sites.select(
        *SITE_COLUMNS, F.sum("weight").over(location_window).alias("same_spot")
    ).dropna()
    site_stats = (
        union_all([prior_neighbors, same_location])
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.sum("near_weight").alias("precursors"),
            F.sum("same_spot").alias("same_spot_precursors"),
            expr("min(day - near_day) AS days_since_precursor"),
        )
    )
    count_columns = ["precursors", "same_spot_precursors"]
    joined = lookup_join(
        events, materialize(site_stats), SITE_COLUMNS, spread_by=["crime_id"]
    )
    return joined.fillna(0, count_columns).select(
        *EVENT_COLUMNS, *count_columns, "days_since_precursor"
    )


def find_near_repeat_chains(
    valid_df: DataFrame, radius_feet: int = 500, days: int = 14
) -> DataFrame:
    """Assign each distinct event to a chain of events linked transitively within both limits.

    Events in a clique (a small cell and period) are always linked, so cliques serve as graph nodes.
    """
    events, sites = _build_events_and_sites(valid_df)
    proximity = ProximityJoin(radius_feet * _UNITS_PER_FOOT, days)
    aggregates = {
        "chain_first_id": F.min("crime_id"),
        "chain_events": count("*"),
        "chain_start": F.min("incident_date"),
        "chain_end": F.max("incident_date"),
    }
    nodes = events.select(*EVENT_COLUMNS, proximity.clique().alias("node"))
    return with_component_totals(nodes, proximity.links(sites), aggregates).select(
        *EVENT_COLUMNS, *aggregates
    )


@job
def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident in the current extract, count nearby same-type ones in the prior two weeks."""
    return count_precursors(read_valid(spark, data_dir))


@job
def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the incidents in the current extract into near-repeat chains."""
    return find_near_repeat_chains(read_valid(spark, data_dir))


def _build_events_and_sites(valid_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct geocoded events with `SITE_COLUMNS`, and sites weighted by event count."""
    events = materialize(
        valid_df.where(HAS_XY_COORDINATES).select(*EVENT_COLUMNS).distinct()
    ).selectExpr(
        "*",
        "primary_crime_type AS kind",
        "unix_date(incident_date) AS day",
        f"CAST(x_coordinate * {_UNITS_PER_FOOT} AS BIGINT) AS x",
        f"CAST(y_coordinate * {_UNITS_PER_FOOT} AS BIGINT) AS y",
    )
    return events, materialize(
        events.groupBy(*SITE_COLUMNS).agg(count("*").alias("weight"))
    )
