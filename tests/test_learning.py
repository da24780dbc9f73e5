"""Test ML models for holdout accuracy against simple baselines and for target leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from blotter.learning.arrests import ArrestModel, NotConvergedError, predict_arrest
from blotter.learning.centers import incident_centers, fit_cluster_centers
from blotter.learning.forecast import forecast_district_incidents
from blotter.learning.segments import segment_beats
from blotter.learning.unusual import FEATURE_PAIRS, compute_anomaly_scores
from blotter.models.staging import read_valid
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import make_date_overrides, make_incident, make_staged_df


def compute_squared_distances(points, centers) -> np.ndarray:
    return ((np.array(points)[:, None] - np.array(centers)) ** 2).sum(axis=2)


def test_arrest_model_outperforms_crime_type_baseline(spark, data_dir):
    reference_rows = run_reference_sql(data_dir, "valid_rows")
    outcomes = defaultdict(list)
    for row in reference_rows:
        if row["incident_year"] <= 2022 and row["was_arrest_made"] is not None:
            for crime_type in (row["primary_crime_type"], None):
                outcomes[crime_type].append(row["was_arrest_made"])
    rates = {crime_type: fmean(flags) for crime_type, flags in outcomes.items()}

    predictions = predict_arrest(spark, data_dir).collect()
    holdout_ids = Counter(
        row["crime_id"] for row in reference_rows if row["incident_year"] > 2022
    )
    assert Counter(row.crime_id for row in predictions) == holdout_ids
    assert all(0 <= row.arrest_probability <= 1 for row in predictions)
    labeled = [row[2:] for row in predictions if row.was_arrest_made is not None]
    brier_score = fmean(
        (probability - arrest) ** 2 for _, arrest, probability in labeled
    )
    assert brier_score < fmean(
        (rates.get(crime_type, rates[None]) - arrest) ** 2
        for crime_type, arrest, _ in labeled
    )


def test_arrest_score_ignores_label_and_handles_unseen_categories(spark):
    train_rows = [
        make_incident(id, arrest=id % 2 == 0, domestic=id % 2 == 0) for id in range(200)
    ]
    holdout_df = make_staged_df(
        spark,
        make_incident(1, domestic=True, arrest=True),
        make_incident(2, domestic=True, arrest=None, updated_on=None),
        make_incident(3, domestic=False),
        make_incident(
            4, primary_type="NEW", iucr=None, location_description="", domestic=None
        ),
    )
    scored_df = ArrestModel.fit(make_staged_df(spark, *train_rows)).score(holdout_df)
    probabilities = dict(scored_df.select("crime_id", "arrest_probability").collect())
    assert (
        probabilities[1] == probabilities[2] > probabilities[4] > probabilities[3] > 0
    )


def test_arrest_fit_converges_within_tolerance_or_raises(spark, data_dir):
    valid_df = read_valid(spark, data_dir)
    loose_fit, tight_fit = (
        ArrestModel.fit(valid_df, tol).regression.stages[-1] for tol in (1e-1, 1e-3)
    )
    assert loose_fit.summary.totalIterations < tight_fit.summary.totalIterations
    with pytest.raises(NotConvergedError, match="after 2 iterations"):
        ArrestModel.fit(valid_df, max_iterations=2)


def test_forecast_outperforms_seasonal_naive_baseline_without_leakage(spark, data_dir):
    counts = Counter(
        (row["district"], row["incident_date"].replace(day=1))
        for row in run_reference_sql(data_dir, "valid_rows")
    )
    districts = {
        district for district, month in counts if 2015 <= month.year <= 2023
    } - {None}
    valid_df = read_valid(spark, data_dir)
    forecasts = forecast_district_incidents(valid_df, 2024).collect()

    assert Counter(row.district for row in forecasts) == dict.fromkeys(districts, 12)
    for district, month, actual, naive, forecast in forecasts:
        assert (actual, naive) == (
            counts[district, month],
            counts[district, month.replace(year=2023)],
        )
        assert forecast >= 0
    mae = fmean(abs(row.forecast_incidents - row.actual_incidents) for row in forecasts)
    assert mae < fmean(
        abs(row.naive_incidents - row.actual_incidents) for row in forecasts
    )

    no_holdout_df = forecast_district_incidents(
        valid_df.where(F.year("incident_date") < 2024), 2024
    )
    assert_same_rows(
        no_holdout_df.drop("actual_incidents"), [row[:2] + row[3:] for row in forecasts]
    )


def test_forecast_tracks_level_shifts_and_ignores_spikes(spark):
    def make_monthly_incidents(years, count, **overrides):
        months = (datetime(year, month, 1) for year in years for month in range(1, 13))
        return [
            make_incident(**make_date_overrides(month), **overrides) for month in months
        ] * count

    spike = [make_incident(**make_date_overrides(datetime(2023, 6, 1)))] * 3000
    rows = (
        make_monthly_incidents(range(2015, 2024), 10)
        + spike
        + make_monthly_incidents(range(2020, 2024), 30, district="NEW")
    )
    rows += make_monthly_incidents(
        range(2015, 2023), 3, district="JUMP"
    ) + make_monthly_incidents([2023], 30, district="JUMP")
    for row in forecast_district_incidents(
        make_staged_df(spark, *rows), 2024
    ).collect():
        assert row.forecast_incidents == pytest.approx(
            10 if row.district == "001" else 30, rel=0.3
        )


def test_clusters_have_exact_counts_and_outperform_district_centroids(
    spark, folder, valid_rows
):
    districts = defaultdict(list)
    for row in valid_rows:
        if (x := row["x_coordinate"]) and (y := row["y_coordinate"]):
            districts[row["district"]].append((float(x), float(y)))
    points = [
        point for district_points in districts.values() for point in district_points
    ]

    actual = sorted(incident_centers(spark, folder).collect())
    centers = [(row.center_x, row.center_y) for row in actual]
    assert [row.center_no for row in actual] == list(
        range(1, min(24, len(set(points))) + 1)
    )
    assert centers == sorted(centers)
    distances = compute_squared_distances(points, centers)
    assignments = distances.argmin(axis=1)
    costs = distances.min(axis=1)
    assert [row.incidents for row in actual] == np.bincount(assignments).tolist()
    assert [row.squared_distance for row in actual] == pytest.approx(
        np.bincount(assignments, costs)
    )

    ranked_districts = sorted(
        districts.keys() - {None}, key=lambda name: (-len(districts[name]), name)
    )
    district_centroids = [
        np.mean(districts[name], axis=0) for name in ranked_districts[:24]
    ]
    assert (
        costs.sum()
        <= compute_squared_distances(points, district_centroids).min(axis=1).sum()
    )


def test_each_distinct_point_is_a_center_when_fewer_than_k(spark):
    rows = [
        make_incident(x_coordinate=x, district=None)
        for x in ("0.1", "0.1", "0.1", "5", "9")
    ]
    actual_df = fit_cluster_centers(make_staged_df(spark, *rows), 24).select(
        "center_x", "incidents"
    )
    assert_same_rows(actual_df, [(0.1, 3), (5.0, 1), (9.0, 1)])


def test_clustering_iterates_until_improvement_is_below_tolerance(spark):
    districts = {1: "A", 2: "B"}
    rows = [
        make_incident(x_coordinate=str(x), district=districts.get(x))
        for x in range(1, 42)
    ]
    early_stopped, converged = (
        sorted(
            row.center_x
            for row in fit_cluster_centers(
                make_staged_df(spark, *rows), 2, tol
            ).collect()
        )
        for tol in (0.9, 1e-9)
    )
    assert (early_stopped, converged) == ([1.0, 21.5], [10.5, 31.0])


def test_beats_with_similar_incidents_share_a_segment(spark):
    night_overrides = make_date_overrides(datetime(2020, 1, 1, 2)) | {
        "primary_type": "BATTERY",
        "arrest": True,
    }
    rows = [make_incident(beat=beat) for beat in ("0111", "111", "0112", None)]
    rows += [make_incident(beat=beat, **night_overrides) for beat in ("0221", "0222")]
    actual = (
        segment_beats(make_staged_df(spark, *rows * 50), segments=2)
        .orderBy("beat")
        .collect()
    )

    assert [(row.beat, row.incidents, row.peer_arrest_rate) for row in actual] == [
        ("0111", 100, 0.0),
        ("0112", 50, 0.0),
        ("0221", 50, 1.0),
        ("0222", 50, 1.0),
    ]
    assert (
        actual[0].segment_no
        == actual[1].segment_no
        != actual[2].segment_no
        == actual[3].segment_no
    )


def test_segments_split_by_crime_type_within_category_without_singletons(spark):
    types_by_beat = {
        "1": "THEFT",
        "2": "THEFT",
        "3": "BURGLARY",
        "4": "BURGLARY",
        "5": "BURGLARY",
    }
    rows = [
        make_incident(beat=beat, primary_type=crime_type)
        for beat, crime_type in types_by_beat.items()
    ]
    rows.append(make_incident(beat="5", primary_type="ROBBERY"))
    actual = (
        segment_beats(make_staged_df(spark, *rows * 50), segments=3)
        .orderBy("beat")
        .collect()
    )
    segments = [(row.segment_trait, row.segment_beats) for row in actual]
    assert segments == [("offense: THEFT", 2)] * 2 + [("offense: BURGLARY", 3)] * 3


def map_square(row):
    point = row["x_coordinate"], row["y_coordinate"]
    return tuple(math.floor(coord / 10_000) for coord in point) if all(point) else None


def test_anomaly_scores_match_python_reference(spark, folder, valid_rows):
    rows = [
        row
        | {
            "day_part": row["incident_datetime"].hour // 6,
            "map_square": map_square(row),
        }
        for row in valid_rows
    ]
    block_counts = Counter(
        row["block_address"] for row in rows if row["block_address"] is not None
    )
    max_block_weight = 3 * fmean(block_counts.values())
    weights = [
        min(1, max_block_weight / (block_counts[row["block_address"]] or 1))
        for row in rows
    ]
    scores = [0.0] * len(rows)
    for pair in FEATURE_PAIRS:
        indexed_pairs = enumerate(map(itemgetter(*pair), rows))
        non_null_pairs = {
            i: values for i, values in indexed_pairs if None not in values
        }
        joint_counts = Counter()
        left_counts = Counter()
        right_counts = Counter()
        for i, (left, right) in non_null_pairs.items():
            for counter, value in (
                (joint_counts, (left, right)),
                (left_counts, left),
                (right_counts, right),
            ):
                counter[value] += weights[i]
        for i, (left, right) in non_null_pairs.items():
            expected_count = (
                max(left_counts[left] - 1, 0)
                * max(right_counts[right] - 1, 0)
                / left_counts.total()
            )
            scores[i] += max(
                0, math.log((expected_count + 1) / max(joint_counts[left, right], 1))
            )

    actual_df = compute_anomaly_scores(read_valid(spark, folder)).select(
        "crime_id", "unusual_score"
    )
    assert_same_rows(
        actual_df, [(row["crime_id"], score) for row, score in zip(rows, scores)]
    )


def test_mismatched_common_values_score_higher_than_rare_value(spark):
    rows = [
        make_incident(1),
        make_incident(2, iucr="0486", primary_type="BATTERY"),
    ] * 100
    rows += [
        make_incident(3, iucr="0486"),
        make_incident(4, location_description="PIER", beat=None),
    ]
    actual = (
        compute_anomaly_scores(make_staged_df(spark, *rows))
        .orderBy(desc("unusual_score"))
        .collect()
    )
    assert len(actual) == len(rows)
    assert (actual[0].crime_id, actual[0].most_unusual_pair) == (
        3,
        "iucr_code + primary_crime_type",
    )
    assert actual[0].unusual_score > 3 > 0.1 > actual[1].unusual_score


def test_mismatched_areas_score_highest_despite_skewed_block(spark):
    def make_area_incident(i, **overrides):
        areas = dict.fromkeys(
            ("beat", "district", "ward", "community_area"), str(i % 4)
        )
        return make_incident(**{"block": f"BLOCK {i % 400}"} | areas | overrides)

    rows = [make_area_incident(i) for i in range(1800)]
    rows += [make_area_incident(i, location_description="PLATFORM") for i in range(4)]
    rows += [make_area_incident(0, block="HUB", location_description="PLATFORM")] * 200
    rows += [
        make_area_incident(1, id=2, district="2"),
        make_area_incident(2, id=3, ward="3"),
    ]
    actual = (
        compute_anomaly_scores(make_staged_df(spark, *rows))
        .orderBy(desc("unusual_score"))
        .take(3)
    )
    flagged = {(row.crime_id, row.most_unusual_pair) for row in actual[:2]}
    assert flagged == {(2, "beat + district"), (3, "beat + ward")}
    assert actual[1].unusual_score > 2 * actual[2].unusual_score
