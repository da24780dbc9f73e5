"""Test column expressions against plain Python. Inputs are synthetic, many deliberately malformed."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pytest

from blotter.functions.keys import NULL_PLACEHOLDER, date_key, surrogate_key
from blotter.functions.labels import normalize_label, label_by_keyword, zero_pad
from blotter.functions.measures import change_rate
from blotter.functions.parsing import (
    parse_decimal,
    parse_timestamp,
    parse_rounded_int,
    is_time,
)
from blotter.functions.times import day_of_week, day_part, seconds_between
from blotter.session import create_local_df

_MUTATION_CHARACTERS = "0123456789 +-./:TtZaPe\t\n ٣"


def generate_single_edit_variants(*texts: str) -> list[str]:
    """Return the inputs and their single-character insertions, deletions and substitutions."""
    return sorted(
        {
            text[:pos] + char + text[pos + skip :]
            for text in texts
            for pos in range(len(text) + 1)
            for char in ["", *_MUTATION_CHARACTERS]
            for skip in (0, 1)
        }
    )


def read_number(text: str) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r" *[+-]?\d{1,9}(\.\d{1,9})? *", text, re.ASCII)
        else None
    )


def read_time(text: str) -> datetime | None:
    text = text.strip(" ").upper()
    formats = {
        "9999-99-99T99:99:99.999": "%Y-%m-%dT%H:%M:%S.%f",
        "99/99/9999 99:99:99 AM": "%m/%d/%Y %I:%M:%S %p",
        "99/99/9999 99:99:99 PM": "%m/%d/%Y %I:%M:%S %p",
    }
    try:
        return datetime.strptime(text, formats[re.sub("[0-9]", "9", text)])
    except (KeyError, ValueError):
        return None


def evaluate_column(spark, values, data_type, column):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column).collect()]


@pytest.fixture(params=["true", "false"])
def any_mode(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def test_numbers_parse_exactly_or_return_null(any_mode):
    texts = generate_single_edit_variants(
        "2019.0", " -2.5 ", "999999999.499999999", "+0.5", "7"
    )
    df = create_local_df(any_mode, [(text,) for text in texts], "text string")
    actual = df.selectExpr(
        "text", parse_decimal("text"), parse_rounded_int("text")
    ).collect()
    for text, decimal_value, int_value in actual:
        expected = read_number(text)
        assert decimal_value == expected, text
        assert int_value == (
            None if expected is None else expected.quantize(1, ROUND_HALF_UP)
        ), text


def test_parses_only_valid_timestamps_in_supported_formats(any_mode):
    texts = generate_single_edit_variants(
        "2020-02-29T23:59:59.001",
        "2023-03-12T02:30:00.000",
        "12/31/2000 12:05:00 AM",
        " 02/29/2024 12:00:00 pm ",
    )
    texts += [
        template.format(year, month, day)
        for template in (
            "{:04}-{:02}-{:02}T10:00:00.000",
            "{1:02}/{2:02}/{0:04} 10:00:00 PM",
        )
        for year in (0, 1582, 1900, 2000, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    df = create_local_df(any_mode, [(text,) for text in texts], "text string")
    for text, is_valid, parsed in df.selectExpr(
        "text", is_time("text"), parse_timestamp("text")
    ).collect():
        assert (is_valid, parsed) == (
            read_time(text) is not None,
            read_time(text),
        ), text


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    df = create_local_df(spark, [("é", 7), ("", None)], "name string, number int")
    assert [row[0] for row in df.select(surrogate_key("name", "number")).collect()] == [
        md5(text.encode()).hexdigest() for text in ("é-7", f"-{NULL_PLACEHOLDER}")
    ]


def test_date_key_and_day_of_week(spark):
    days = [date(2024, 9, 1), date(2024, 9, 7), date(999, 1, 2)]
    assert evaluate_column(spark, days, "date", date_key("value")) == [
        20240901,
        20240907,
        9990102,
    ]
    assert evaluate_column(spark, days[:2], "date", day_of_week("value")) == [0, 6]


def test_day_parts_begin_every_six_hours(spark):
    timestamps = [datetime(2024, 1, 1, hour, 59) for hour in (5, 6, 17, 18)]
    day_parts = evaluate_column(spark, timestamps, "timestamp_ntz", day_part("value"))
    assert day_parts == ["Night", "Morning", "Afternoon", "Evening"]


def test_seconds_between_rounds_down_and_ignores_dst(strained):
    start = datetime(2023, 3, 12, 1, 0, 0, 1000)
    intervals = [(start, datetime(2023, 3, 12, 4)), (start, datetime(2023, 3, 12, 1))]
    df = create_local_df(
        strained, intervals, "start timestamp_ntz, finish timestamp_ntz"
    )
    actual = df.select(seconds_between("start", "finish")).collect()
    assert [row[0] for row in actual] == [3 * 3600 - 1, -1]


def test_case_folding_is_ascii_only(spark):
    keywords = {"Road": ("STREET",), "Green": ("PARK", "A.B"), "Joe's": ("JOE'S",)}
    descriptions = ["park street", "PARKING DECK", "ſtreet", "AXB", None, "at joe's"]
    labels = evaluate_column(
        spark, descriptions, "string", label_by_keyword("value", keywords, "Other")
    )
    assert labels == ["Road", "Green", "Other", "Other", "Other", "Joe's"]
    assert evaluate_column(
        spark, [" a-b_1\t", "été—x", "..."], "string", normalize_label("value")
    ) == [
        "AB1",
        "éTé—X",
        "",
    ]


def test_zero_pad_does_not_truncate(spark):
    codes = evaluate_column(
        spark, ["11", "12345", None], "string", zero_pad("value", 4)
    )
    assert codes == ["0011", "12345", None]


def test_change_rate_is_null_for_zero_baseline(spark):
    df = create_local_df(spark, [(3, 2), (3, 0)], "now bigint, before bigint")
    assert [row[0] for row in df.select(change_rate("now", "before")).collect()] == [
        0.5,
        None,
    ]
