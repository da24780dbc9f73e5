"""Test approximate aggregations and sampling against exact results computed in plain Python."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest

from blotter.plans.exports import stratified_dev_sample
from blotter.reports import estimates


def map_point(row: dict) -> tuple | None:
    return (
        (row["latitude"], row["longitude"])
        if row["latitude"] and row["longitude"]
        else None
    )


def test_distinct_counts_are_within_five_percent(spark, folder, valid_rows):
    groups = defaultdict(list)
    for row in valid_rows:
        counted_values = (row["crime_id"], row["case_number"], map_point(row))
        for year in (row["incident_year"], None):
            groups[row["district"], year].append(counted_values)

    actual = estimates.approx_distinct_by_district(spark, folder).collect()
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for district, year, row_count, *approx_counts in actual:
        assert row_count == len(groups[district, year])
        for estimate, values in zip(
            approx_counts, zip(*groups[district, year]), strict=True
        ):
            exact = len(set(values) - {None})
            assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_lag_quantiles_are_within_rank_error_tolerance(spark, folder, valid_rows):
    lags = defaultdict(list)
    for row in valid_rows:
        if row["last_updated_at"]:
            lag = row["last_updated_at"] - row["incident_datetime"]
            lags[row["primary_crime_type"]].append(lag // timedelta(seconds=1))

    actual = estimates.approx_update_lag_quantiles(spark, folder).collect()
    assert len(actual) == len(lags)
    for crime_type, count, min_lag, *quantiles, max_lag in actual:
        sorted_lags = sorted(lags[crime_type])
        assert (count, min_lag, max_lag) == (
            len(sorted_lags),
            sorted_lags[0],
            sorted_lags[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(sorted_lags, estimate) + 1,
                bisect_right(sorted_lags, estimate) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_finds_all_frequent_points(spark, folder, valid_rows):
    counts = Counter(filter(None, map(map_point, valid_rows)))
    tolerance = 0.0005 * counts.total()
    actual = {
        row[:2]: row
        for row in estimates.approx_frequent_addresses(spark, folder).collect()
    }
    assert {
        point for point, count in counts.items() if count >= 2 * tolerance
    } <= actual.keys()
    for point, row in actual.items():
        assert abs(row.approx_incidents - counts[point]) <= tolerance <= counts[point]
        assert row.located_rows == counts.total()


def test_finds_frequent_points_when_sketch_exceeds_capacity(spark):
    latitude_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2500 = 1 THEN -2 ELSE id END AS latitude"
    points_df = spark.range(500_000).selectExpr(latitude_expr, "1 AS longitude")
    [actual] = estimates.find_frequent_points(points_df).collect()
    assert actual.latitude == -1
    assert actual.approx_incidents == pytest.approx(500, abs=250)


def test_dev_sample_keeps_five_percent_of_each_stratum(spark, folder, valid_rows):
    population = set(
        map(itemgetter("incident_year", "primary_crime_type", "crime_id"), valid_rows)
    )
    sizes = Counter(unit[:2] for unit in population)
    quotas = {stratum: math.ceil(size / 20) for stratum, size in sizes.items()}

    sample = stratified_dev_sample(spark, folder).collect()
    assert len({row[:3] for row in sample} & population) == len(sample)
    assert Counter(row[:2] for row in sample) == quotas
    assert all(
        row[3:] == (sizes[row[:2]], sizes[row[:2]] / quotas[row[:2]]) for row in sample
    )
