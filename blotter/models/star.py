"""Star schema access for data tests and reports, read from a warehouse or derived on demand."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, expr, struct, when

from blotter import tables
from blotter.functions.keys import surrogate_key
from blotter.models import locations
from blotter.models.cases import case_dimension
from blotter.models.crime_types import crime_type_dimension, offense_attributes
from blotter.models.dates import date_dimension
from blotter.models.fact import (
    LOCATION_JOIN_KEYS,
    MEASURES,
    build_fact_from_dimensions,
    build_location_lookup,
    prepare_for_key_lookup,
)
from blotter.models.staging import filter_valid, read_staged
from blotter.operators.joins import lookup_join, materialize_for_size_stats
from blotter.operators.sizing import materialize_with_small_row_groups
from blotter.storage.warehouse import TableName, Warehouse

# The sort columns used when listing each dimension.
DIMENSION_ORDER = {
    tables.DIM_DATE: ("calendar_date",),
    tables.DIM_CRIME_TYPE: ("primary_crime_type", "crime_description", "iucr_code"),
    tables.DIM_LOCATION: ("district", "beat", "location_description", "location_key"),
    tables.DIM_CASE: ("case_number", "crime_id"),
}


class StarSchema(ABC):
    """Interface that reports and data tests use to query the star schema."""

    @abstractmethod
    def model(self, name: TableName) -> DataFrame:
        """Return one of the six `tables.STAR_MODELS`."""

    @abstractmethod
    def facts(self, *columns: str) -> DataFrame:
        """Return the measures with the requested fact columns and dimension labels.

        A label is null if the foreign key is null or unmatched. One row may represent an
        incident's `incident_count` fact rows, one per matching location, so sum the
        measures instead of counting rows. The `location_set` column identifies those locations,
        and `location_set_size` is their count.
        """

    def fact_rows(self, *columns: str) -> DataFrame:
        """Like `facts`, but return exactly one row per fact row and only the requested columns."""
        exploded_df = self.facts(
            *(name for name in columns if name not in MEASURES)
        ).withColumn("_copy", expr("explode(sequence(1, incident_count))"))
        per_row_measures = {name: expr(f"CAST({name} > 0 AS INT)") for name in MEASURES}
        return exploded_df.withColumns(per_row_measures).select(*columns)

    def in_order(self, dimension: TableName) -> DataFrame:
        """Return a dimension sorted for listing or export, since stored tables are unordered."""
        return self.model(dimension).orderBy(
            *map(asc_nulls_last, DIMENSION_ORDER[dimension])
        )

    def _calendar(self) -> DataFrame:
        return self.model(tables.DIM_DATE).withColumn(
            "incident_date_key", col("date_key")
        )


class PublishedStarSchema(StarSchema):
    """A star schema read from a warehouse. Only dimensions with requested labels are joined.

    Every build reassigns location keys, so reports read locations and offenses from the
    dimension versions the fact was built on, even if newer ones are published. `staged_df`
    optionally overrides the staging view.
    """

    def __init__(
        self, warehouse: Warehouse, staged_df: DataFrame | None = None
    ) -> None:
        self.warehouse = warehouse
        self._staged = staged_df

    def model(self, name: TableName) -> DataFrame:
        if name == tables.STAGED and self._staged is not None:
            return self._staged
        return self.warehouse.read(name)

    def facts(self, *columns: str) -> DataFrame:
        fact_table = self.warehouse.table(tables.FACT)
        manifest = fact_table.manifest()

        def read_pinned_version(name: TableName) -> DataFrame:
            return self.warehouse.table(name).read(manifest.built_on.get(name.name))

        fact_df = fact_table.read(manifest.version).selectExpr(
            "*",
            "location_key AS location_set",
            "nvl2(location_key, 1, 0) AS location_set_size",
        )
        offense_keys = ["crime_type_key", "primary_crime_type"]
        offenses_df = read_pinned_version(tables.DIM_CRIME_TYPE)
        dimensions = (
            (self._calendar(), ["incident_date_key"]),
            (
                offenses_df.select(
                    *offense_keys, "crime_category", "severity_level"
                ).distinct(),
                offense_keys,
            ),
            (read_pinned_version(tables.DIM_LOCATION), ["location_key"]),
        )
        joined_df = fact_df
        for dimension_df, keys in dimensions:
            joined_df = _join_dimension(
                joined_df, dimension_df, keys, columns, skewed_like=fact_df
            )
        return joined_df.select(*columns, *MEASURES)


class DerivedStarSchema(StarSchema):
    """A star schema computed lazily from staged rows, matching what a build would publish.

    Every label is derived from an incident's own values, so `facts` needs neither keys nor
    dimensions, only the location count for the few join keys that match multiple locations. It
    returns one row per valid staged row.
    """

    def __init__(self, staged_df: DataFrame) -> None:
        self.staged = staged_df
        self._models = {tables.STAGED: staged_df}
        self._locks = {name: threading.Lock() for name in tables.STAR_MODELS}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> DerivedStarSchema:
        """Create a star schema from the current extract in `data_dir`."""
        return cls(read_staged(spark, data_dir))

    @classmethod
    def parse_once(cls, spark: SparkSession, data_dir: str) -> DerivedStarSchema:
        """Like `read`, but materialize the staged rows, for callers that need the keyed fact."""
        return cls(materialize_with_small_row_groups(read_staged(spark, data_dir)))

    def model(self, name: TableName) -> DataFrame:
        builders = {
            tables.DIM_DATE: lambda df: date_dimension(df.sparkSession),
            tables.DIM_CRIME_TYPE: crime_type_dimension,
            tables.DIM_CASE: case_dimension,
            tables.DIM_LOCATION: locations.location_dimension,
            tables.FACT: lambda df: build_fact_from_dimensions(
                df, self.model(tables.DIM_LOCATION)
            ),
        }
        with self._locks[name]:
            if name not in self._models:
                self._models[name] = builders[name](self.staged)
        return self._models[name]

    def facts(self, *columns: str) -> DataFrame:
        incidents_df = prepare_for_key_lookup(filter_valid(self.staged)).withColumns(
            offense_attributes()
        )
        joined_df = lookup_join(
            incidents_df, self._crowded(), LOCATION_JOIN_KEYS, spread_by=["crime_id"]
        )
        # An incident matches at least its own location, unless its latitude or longitude is unpaired.
        has_match = expr("(latitude = 0) = (longitude = 0)")
        fanout = expr("coalesce(locations, 1)")
        labels = locations.place_attributes() | {
            "location_description": col("location_description"),
            "location_set": struct(*LOCATION_JOIN_KEYS),
        }
        joined_df = joined_df.withColumns(
            {
                name: when(has_match, label)
                for name, label in labels.items()
                if name in columns
            }
            | {name: fanout * col(name) for name in MEASURES}
            | {"location_set_size": when(has_match, fanout).otherwise(0)}
            | {"incident_key": surrogate_key("crime_id")}
        )
        if not set(columns) <= set(joined_df.columns):
            joined_df = _join_dimension(
                joined_df,
                self._calendar(),
                ["incident_date_key"],
                columns,
                incidents_df,
            )
        return joined_df.select(*columns, *MEASURES)

    def _crowded(self) -> DataFrame:
        """Return the join keys that match multiple locations, with the count in `locations`."""
        locations_df = locations.nullify_zero_coordinates(
            locations.distinct_locations(self.staged)
        )
        counts_df = (
            build_location_lookup(locations_df)
            .groupBy(*LOCATION_JOIN_KEYS)
            .agg(count("*").alias("locations"))
        )
        return materialize_for_size_stats(counts_df.where("locations > 1"))


def _join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    keys: list[str],
    requested_columns: tuple[str, ...],
    skewed_like: DataFrame,
) -> DataFrame:
    labels = [
        name
        for name in requested_columns
        if name in dimension_df.columns and name not in df.columns
    ]
    if not labels:
        return df
    lookup_df = dimension_df.select(*keys, *labels)
    return lookup_join(
        df, lookup_df, keys, spread_by=["crime_id"], skewed_like=skewed_like
    )
