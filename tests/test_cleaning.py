"""Test rule-based labeling and offense label standardization."""

from __future__ import annotations

from datetime import datetime

from blotter.cleaning.rewordings import conform_offenses
from blotter.cleaning.rules import label_by_rules
from blotter.models.staging import read_staged
from blotter.sources.inputs import RULES, read_input
from tests.compare import assert_same_rows
from tests.rows import make_date_overrides, make_incident, make_staged_df


def test_joined_and_inlined_rules_produce_same_labels(strained, awkward_dir):
    incidents_df = read_staged(strained, awkward_dir).select(
        "crime_id", "primary_crime_type"
    )
    rules_df = read_input(strained, awkward_dir, RULES)
    joined_df = label_by_rules(
        incidents_df, "primary_crime_type", rules_df, "type", max_inline_rules=0
    )
    assert_same_rows(
        joined_df, label_by_rules(incidents_df, "primary_crime_type", rules_df, "type")
    )


def test_legacy_labels_map_to_current_offense(spark):
    def make_rows(count, year, *offense_values):
        offense = dict(
            zip(("iucr", "primary_type", "description"), offense_values, strict=True)
        )
        return [
            make_incident(**offense, **make_date_overrides(datetime(year, 1, 1)))
        ] * count

    staged_df = make_staged_df(
        spark,
        *make_rows(30, 2016, "0910", "MV THEFT", "ATT: AUTO"),
        *make_rows(5, 2024, "0910", "MOTOR VEHICLE THEFT", "ATTEMPT - AUTOMOBILE"),
        *make_rows(4, 2020, "910", "motor vehicle theft ", None),
        *make_rows(3, 2016, None, "MV THEFT", "att auto"),
        *make_rows(2, 2016, None, "MV THEFT", "NEVER SEEN"),
        *make_rows(1, 2024, None, None, None),
        *make_rows(9, 2024, "0110", "THEFT", "ATT: AUTO"),
    )
    current_offense = (
        "0910",
        "MOTOR VEHICLE THEFT",
        "ATTEMPT - AUTOMOBILE",
        "Property Crime",
    )
    assert_same_rows(
        [row[3:] for row in conform_offenses(staged_df).collect()],
        [
            (30, *current_offense, "code"),
            (5, *current_offense, "code"),
            (4, *current_offense, "code"),
            (3, *current_offense, "wording"),
            (2, None, "MOTOR VEHICLE THEFT", "NEVER SEEN", "Property Crime", "type"),
            (1, None, None, None, "Other", "nothing"),
            (9, "0110", "THEFT", "ATT: AUTO", "Property Crime", "code"),
        ],
    )
