"""Classify and normalize labels. Case handling is ASCII-only and locale-independent."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    translate,
)

Groups = Mapping[str, Sequence[str]]


def first_match(conditions: Mapping[str, str], default: str) -> Column:
    """Return the first label whose SQL condition is true, treating null as false."""
    when_clauses = " ".join(
        f"WHEN {sql} THEN {_quote_sql_string(label)}"
        for label, sql in conditions.items()
    )
    return expr(f"CASE {when_clauses} ELSE {_quote_sql_string(default)} END")


def label_by_value(column: str, groups: Groups, default: str) -> Column:
    """Return the first label whose group contains the column's exact value."""

    def build_in_condition(values: Sequence[str]) -> str:
        return f"{column} IN ({', '.join(map(_quote_sql_string, values))})"

    return first_match(
        {label: build_in_condition(values) for label, values in groups.items()}, default
    )


def label_by_keyword(column: str, groups: Groups, default: str) -> Column:
    """Return the first label with a keyword that occurs anywhere in the text, ignoring case."""

    def build_rlike_condition(keywords: Sequence[str]) -> str:
        return f"{column} RLIKE {_quote_sql_string('(?i)' + '|'.join(map(re.escape, keywords)))}"

    return first_match(
        {label: build_rlike_condition(keywords) for label, keywords in groups.items()},
        default,
    )


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_label(text: Column | str) -> Column:
    """Remove non-alphanumeric ASCII characters and uppercase ASCII letters."""
    return ascii_upper(regexp_replace(text, r"[\p{ASCII}&&[^A-Za-z0-9]]+", ""))


def zero_pad(code: Column | str, width: int) -> Column:
    """Left-pad a code to restore leading zeros dropped by spreadsheets, without truncating it."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
