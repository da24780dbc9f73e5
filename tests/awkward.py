"""Synthetic input tables with ties, duplicates, boundary values and malformed data.

Values are sampled from short lists to force collisions between rows, and much of the text is
deliberately corrupted.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from blotter.sources.inputs import (
    CSV_LINES,
    CURRENT_EXTRACT,
    DELIVERIES,
    PRIOR_EXTRACT,
    RULES,
)
from blotter.sources.schemas import RAW_SCHEMA
from tests.rows import make_delivery_rows, make_incident

# Calendar and reporting period boundaries, a leap day, and daylight saving time gaps and overlaps.
_BASE_TIMESTAMPS = [
    datetime(2009, 12, 31, 23, 59, 59),
    datetime(2015, 2, 23),
    datetime(2020, 2, 29, 12),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 9, 30, 0, 15),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2024, 12, 17),
    datetime(2030, 12, 29),
]
_TIME_OFFSETS = [
    timedelta(days=days, milliseconds=millis)
    for days in (0, 1, 2, 14, 15, 30)
    for millis in (0, 0, 1)
]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "soon",
    "2023-02-29T10:00:00.000",
    "2023-04-31T10:00:00.000",
    "2023-01-01T24:00:00.000",
    "2023-01-01 10:00:00",
    "\t2023-01-01T10:00:00.000",
    "01/01/2023 00:30:00 AM",
    "01/01/2023 13:30:00 PM",
    "1582-10-10T10:00:00.500",
    "12/31/1969 11:59:59 PM",
    "9999-06-30T23:59:59.999",
]
_EDGE_CASE_NUMBERS = ["", "n/a", "1e3", ".5", "5.", "1234567890", "1.0000000001"]
_EDGE_CASE_NUMBERS += ["١٢", "12\n", "0", "-0.0"]
_OFFENSES = [
    ("0110", "THEFT", "A-B"),
    ("0110", "THEFT-A", "B"),
    ("110", "THEFT ", "a b"),
    ("0486", "BATTERY", "SIMPLE"),
    ("0486", "BATTERY", 'SO-CALLED "SIMPLE", \\ÉTÉ'),
    ("0486", "Battery", ""),
    ("0130", "HOMICIDE", "😀"),
    ("0130", "HOMICIDE", "￿"),
    ("0320", "ROBBERY", "..."),
    ("1811", "NARCOTICS", "été"),
    ("0470", "PUBLIC PEACE VIOLATION", "ÉTÉ"),
    ("0261", "CRIM SEXUAL ASSAULT", "NOTE " * 400),
    ("", "", ""),
]
_LOCATION_DESCRIPTIONS = ["STREET", "residence", "APARTMENT, HALL", "PARKING DECK"]
_LOCATION_DESCRIPTIONS += ["ſtreet", "PARK", "Unknown", ""]
_AREAS = [
    ("0111", "001", "7", "12"),
    ("0111", "1", " 6.5 ", "12"),
    ("1-2", "3", "10", "5"),
    ("1", "2-3", "+10.49", "5"),
    ("-1", "-1", "-0.5", "-1"),
]
_POINTS = [("44.5", "-38.5"), ("44.500", " -38.50"), ("44.504999999", "-0.000000001")]
_EASTINGS = ["1000", "1300", "1500", "1500.000000001", "1999.999999999"]
_EASTINGS += ["-1", "999999999.999999999"]
_NORTHINGS = ["2000", "2400", "1999.999999999"]


def generate_edge_case_tables(seed: int, n_rows: int = 900) -> dict[str, list[dict]]:
    rng = Random(seed)
    current = _generate_incidents(rng, n_rows)
    edited = [row | {"ward": "8"} for row in rng.sample(current, n_rows // 10)]
    redelivered = [
        row | {"arrest": rng.choice([True, False, None])} for row in current[::6]
    ]
    updates = _generate_incidents(rng, n_rows // 2, first_id=n_rows // 3) + redelivered
    rng.shuffle(updates)
    return {
        CURRENT_EXTRACT: current,
        PRIOR_EXTRACT: current[: n_rows // 2]
        + edited
        + _generate_incidents(rng, n_rows // 10, n_rows // 2),
        DELIVERIES: make_delivery_rows(
            updates[0::3], [make_incident(None)], updates[1::3], updates[2::3]
        ),
        CSV_LINES: _generate_csv_lines(rng, _generate_incidents(rng, n_rows // 2)),
        RULES: _rules(rng),
    }


def _generate_incidents(rng: Random, n_rows: int, first_id: int = -3) -> list[dict]:
    """Generate incidents with duplicate IDs, skew on one ID and one block, and exact duplicate rows."""
    rows = [
        _generate_incident(rng, first_id + rng.randrange(n_rows * 2 // 3))
        for _ in range(n_rows)
    ]
    for row in rows[::10]:
        row["id"] = 2**40
    duplicate_row = make_incident(
        7, date_text="2023-03-14T02:30:00.000", year_text="2023", block="HUB"
    )
    rows += [duplicate_row] * (n_rows // 20)
    rng.shuffle(rows)
    return rows


def _generate_incident(rng: Random, incident_id: int) -> dict:
    timestamp = rng.choice(_BASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)
    year = rng.choice(
        [timestamp.year] * 6 + [f"{timestamp.year}.0", "2014.5", "2014.49", 2021, 99999]
    )
    values = [
        incident_id,
        rng.choice(
            [f"C{incident_id}", f"C{incident_id}", f"C{incident_id + 1}", "", "SHARED"]
        ),
        _generate_timestamp_text(rng, timestamp),
        _generate_number_text(rng, str(year)),
        *rng.choice(_OFFENSES[: rng.choice([4, len(_OFFENSES)])]),
        rng.choice(["06", "08A", None]),
        rng.choice(["HUB", "HUB", "hub ", "H-U-B", "", f"BLOCK {rng.randrange(15)}"]),
        rng.choice(_LOCATION_DESCRIPTIONS),
        *rng.choice(_AREAS),
        _generate_number_text(rng, rng.choice(_EASTINGS)),
        _generate_number_text(rng, rng.choice(_NORTHINGS)),
        *(_generate_number_text(rng, degrees) for degrees in rng.choice(_POINTS)),
        rng.random() < 0.3,
        rng.random() < 0.3,
        _generate_timestamp_text(
            rng,
            rng.choice(_BASE_TIMESTAMPS)
            + rng.choice(_TIME_OFFSETS[: rng.choice([1, 18])]),
        ),
    ]
    return {
        name: None if rng.random() < 0.04 else value
        for name, value in zip(RAW_SCHEMA.names, values, strict=True)
    }


def _generate_timestamp_text(rng: Random, timestamp: datetime) -> str:
    if rng.random() < 0.08:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    text = rng.choice(
        [
            timestamp.isoformat(timespec="milliseconds"),
            f"{timestamp:%m/%d/%Y %I:%M:%S %p}",
        ]
    )
    return rng.choice([text, text, text.lower(), f"  {text} "])


def _generate_number_text(rng: Random, text: str) -> str:
    return rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.06 else text


def _generate_csv_lines(rng: Random, rows: list[dict]) -> list[dict]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        is_quoted = '"' in text or "," in text or rng.random() < 0.03
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    header = ",".join(RAW_SCHEMA.names)
    lines = [",".join(map(format_field, row.values())) for row in rows]
    valid_line = ",".join(map(str, make_incident(5).values()))
    corruptions = [
        ("MINOR", '"MINOR'),
        ("MINOR", 'MI"NOR'),
        ("MINOR", '"MI"NOR'),
        ("MINOR", '"A\nB"'),
    ]
    corruptions += [
        ("MINOR", "A,B"),
        ("MINOR,", ""),
        ("False,", "no,"),
        ("False,", "falſe,"),
    ]
    lines += [valid_line.replace(old, new, 1) for old, new in corruptions]
    lines += [
        "",
        header,
        "," * 20,
        valid_line + "\r",
        valid_line + "\n",
        " " + valid_line,
        "9" * 18 + valid_line,
    ]
    rng.shuffle(lines)
    lines_by_file = {
        "a.csv": ["﻿" + header, *lines[::2]],
        "b.csv": [valid_line, *lines[1::2]],
        "header only.csv": [header],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]


def _rules(rng: Random) -> list[dict]:
    match_texts = [
        "THEFT",
        "theft",
        "t-a",
        "BATTERY",
        "street",
        "ſ",
        "park",
        "_",
        "%",
        ".",
        "ide",
        None,
    ]
    target_columns = ["primary_type", "location_description"] * 3 + ["block"]
    rules = [
        {
            "target_column": rng.choice(target_columns),
            "match_kind": rng.choice(["equals", "contains", "contains", "regex", None]),
            "match_text": rng.choice(match_texts),
            "rule_label": rng.choice(["It's one", "Two", "", None]),
            "rule_rank": rng.choice([1, 2, 3, None]),
        }
        for _ in range(80)
    ]
    catch_all = {
        "target_column": "primary_type",
        "match_kind": "contains",
        "match_text": "",
    }
    rules.append(catch_all | {"rule_label": "Any"})
    return [rule | {"rule_id": rule_id} for rule_id, rule in enumerate(rules)]
