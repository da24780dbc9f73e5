"""Test the staging, dimension and fact models on small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from blotter.models import locations
from blotter.models.cases import case_dimension
from blotter.models.crime_types import crime_type_dimension
from blotter.models.dates import date_dimension
from blotter.models.fact import (
    DuplicateKeyError,
    build_fact_from_dimensions,
    build_deduplicated_fact,
    require_unique,
)
from blotter.models.staging import stage
from blotter.models.versions import deduplicate_extract
from blotter.storage.scratch import materialize
from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.rows import make_incident, make_raw_df, make_staged_df


@pytest.fixture(scope="module")
def placed(spark):
    """Return staged incidents covering location edge cases.

    Includes two x/y coordinates sharing a lat/lon, a partial lat/lon, a missing lat/lon
    and a null location description.
    """
    return make_staged_df(
        spark,
        make_incident(1),
        make_incident(2, x_coordinate="1001", arrest=None, iucr=None),
        make_incident(3, longitude=None),
        make_incident(4, latitude="0", longitude=None),
        make_incident(5, location_description=None, beat=None, ward="10"),
    )


@pytest.fixture(scope="module")
def dimension(placed):
    return locations.location_dimension(placed)


def test_staging_filters_rows_and_sets_quality_flags(spark):
    staged_df = make_staged_df(
        spark,
        make_incident(None),
        make_incident(1, year_text="2014.49"),
        make_incident(2, year_text="n/a"),
        make_incident(3, date_text="02/30/2020 01:00:00 AM"),
        make_incident(4, year_text="2014.5", primary_type=""),
        make_incident(5, date_text=None, primary_type=None),
        make_incident(6, primary_type=None, location_description=None),
        make_incident(7, location_description=None),
    )
    flags = [
        (4, "VALID"),
        (5, "MISSING_DATE"),
        (6, "MISSING_CRIME_TYPE"),
        (7, "MISSING_LOCATION"),
    ]
    assert_same_rows(staged_df.select("crime_id", "data_quality_flag"), flags)


def test_staging_casts_values_and_preserves_strings(spark):
    overrides = {
        "date_text": " 03/31/2012 12:05:00 am",
        "ward": "6.5",
        "latitude": "1e3",
    }
    raw_df = make_raw_df(
        spark, make_incident(year_text="2012", block=" x ", **overrides)
    )
    row = stage(raw_df, first_year=2012).first()
    assert row.incident_datetime == datetime(2012, 3, 31, 0, 5)
    assert (row.ward, row.latitude, row.longitude) == (7, None, Decimal("-38.5"))
    assert row.block_address == " x "


def test_date_dimension_range_and_attributes(spark, empty_dir):
    dates_df = date_dimension(spark, as_of=date(2024, 9, 30))
    assert_matches_reference_sql(dates_df, empty_dir, "dim_date")
    date_range = dates_df.selectExpr(
        "count(*)", "min(date_key)", "max(date_key)"
    ).first()
    assert tuple(date_range) == (7669, 20100101, 20301230)
    new_year = dates_df.where("date_key = 20210101").first()
    assert (new_year.week_of_year, new_year.day_of_week_number) == (53, 5)
    assert (new_year.month_name, new_year.day_of_week_name) == (
        "January  ",
        "Friday   ",
    )
    assert (new_year.quarter_name, new_year.month_year_name) == ("Q1 2021", "M01 2021")


def test_crime_types_use_most_frequent_fbi_code_and_exact_name_match(spark):
    robberies = [
        make_incident(primary_type="ROBBERY", fbi_code=code)
        for code in ("09", "09", "03")
    ]
    staged_df = make_staged_df(
        spark,
        *robberies,
        make_incident(primary_type="Robbery"),
        make_incident(iucr=None),
    )
    columns = ["crime_type_key", "fbi_code", "crime_category", "severity_level"]
    assert_same_rows(
        crime_type_dimension(staged_df).select(*columns),
        [
            (
                md5(b"0110-ROBBERY-MINOR").hexdigest(),
                "09",
                "Property Crime",
                "Medium Severity",
            ),
            (md5(b"0110-Robbery-MINOR").hexdigest(), "06", "Other", "Low Severity"),
        ],
    )


def test_case_versions_share_surrogate_key(spark):
    arrested = make_incident(arrest=True, domestic=True)
    cases_df = case_dimension(
        make_staged_df(spark, arrested, arrested, make_incident(arrest=None))
    )
    key = md5(b"1").hexdigest()
    expected = [(key, "Domestic with Arrest"), (key, "Unknown")]
    assert_same_rows(cases_df.select("case_key", "case_classification"), expected)


def test_location_keys_are_assigned_before_partial_coordinates_are_nulled(dimension):
    assert_same_rows(
        dimension.select("location_key", "beat_name", "latitude", "x_coordinate"),
        [
            (1, "Unknown Beat", Decimal("44.5"), 1000),
            (2, "Beat 0111", None, 1000),
            (3, "Beat 0111", Decimal("44.5"), 1000),
            (4, "Beat 0111", Decimal("44.5"), 1001),
            (5, "Beat 0111", None, 1000),
        ],
    )


def test_location_dimension_round_trips_to_source_locations(placed, dimension):
    restored_df = locations.from_location_dimension_rows(dimension).drop("location_key")
    assert_same_rows(restored_df, locations.distinct_locations(placed))


def test_fact_has_one_row_per_matching_location(placed, dimension):
    fact_df = build_fact_from_dimensions(placed, dimension)
    expected = [(1, 3), (1, 4), (2, 3), (2, 4), (3, None), (4, 2), (4, 5)]
    assert_same_rows(fact_df.select("crime_id", "location_key"), expected)
    with pytest.raises(DuplicateKeyError):
        require_unique("incident_key")(fact_df)


def test_computed_keys_match_dimension_lookups(placed, dimension):
    lookup_dims = crime_type_dimension(placed), case_dimension(placed)
    assert_same_rows(
        build_fact_from_dimensions(placed, dimension),
        build_fact_from_dimensions(placed, dimension, *lookup_dims),
    )


def test_deduplicated_fact_keeps_lowest_location_key(placed, dimension):
    fact_df = build_deduplicated_fact(placed, dimension)
    assert_same_rows(
        fact_df.select("crime_id", "location_key"), [(1, 3), (2, 3), (3, None), (4, 2)]
    )


def test_deduplication_keeps_latest_version_and_breaks_ties_by_greatest_value(spark):
    staged_df = make_staged_df(
        spark,
        make_incident(1, ward="9", updated_on=None),
        make_incident(1, ward="1"),
        make_incident(2, ward="9"),
        make_incident(2, ward="10"),
        make_incident(2, ward=None),
    )
    assert_same_rows(
        deduplicate_extract(staged_df).select("crime_id", "ward"), [(1, 1), (2, 10)]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_skewed_location_join_fanout_is_spread_across_partitions(
    spark, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    null_coordinates = {"latitude": None, "longitude": None}
    rows = [
        make_incident(id, x_coordinate=str(id), **null_coordinates)
        for id in range(1, 3001)
    ]
    staged_df = materialize(
        make_staged_df(session, *rows, make_incident(0)).coalesce(1)
    )
    fact_df = build_fact_from_dimensions(
        staged_df, materialize(locations.location_dimension(staged_df))
    )

    checksum = F.sum(col("crime_id") * col("location_key"))
    _, row_counts, checksums = zip(
        *fact_df.groupBy(spark_partition_id()).agg(count("*"), checksum).collect()
    )
    assert (sum(row_counts), sum(checksums)) == (3000 * 3000 + 1, sum(range(3001)) ** 2)
    assert max(row_counts) < sum(row_counts) / 4
