"""Detect licenses using prioritized regex rules."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from blotter.llm.documents import text_bytes, unnest_columns, nest_columns
from blotter.llm.license_rules import RULES, Rule

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_DETECTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "pattern": pa.string(),
        "score": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


def with_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document's full text for licenses, without a shuffle, and add these columns:

    - `n_words`: the number of words (runs of letters, digits and non-ASCII characters);
    - `detections`: every rule match, with its word offsets `start` and `end` (exclusive), the
      rule's `label`, `pattern` and `score`, and a `suppressed` flag;
    - `licenses`: the sorted, distinct labels of the unsuppressed detections;
    - `license_score`: the maximum score of those detections, or 0 if there are none.

    A match contained in a longer one is suppressed. Remaining overlaps are resolved by highest
    priority, then longest match, then rule order, then earliest position.

    Rows are processed independently, so null and duplicate ids have no effect. A null or empty text
    has no words and no detections. Texts can be any length.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
            )

    scanned = nest_columns(
        docs, scan=arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE))(text_bytes())
    )
    accepted = F.filter(
        "scan.detections", lambda d: ~d.suppressed & d.label.isNotNull()
    )
    return unnest_columns(
        scanned,
        n_words=col("scan.n_words"),
        detections=col("scan.detections"),
        licenses=sort_array(array_distinct(accepted["label"])),
        license_score=coalesce(array_max(accepted["score"]), lit(0.0)),
    )


class _Match(NamedTuple):
    start: int
    end: int
    rule_no: int


class LicenseScanner:
    """Matches license rules, running each regex only on texts that contain one of its keywords."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        self._by_keyword = defaultdict(list)
        for rule_no, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._by_keyword[keyword].append(rule_no)
        self._keywords = frozenset(self._by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its detections, sorted by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_rules = {
            i
            for word in self._keywords.intersection(words)
            for i in self._by_keyword[word]
        }
        matches = (
            sorted(self._matches(words, candidate_rules)) if candidate_rules else []
        )
        accepted = self._resolve(matches, len(words))
        detections = []
        for match in matches:
            rule = self._rules[match.rule_no]
            fields = (match.start, match.end, rule.label, rule.pattern, rule.score)
            detections.append((*fields, match not in accepted))
        return len(words), detections

    def _matches(
        self, words: list[bytes], candidate_rules: set[int]
    ) -> Iterator[_Match]:
        padded_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        for rule_no in candidate_rules:
            if rule_no not in self._patterns:
                self._patterns[rule_no] = re.compile(
                    f" (?:{self._rules[rule_no].pattern})(?= )".encode()
                )
            for match in self._patterns[rule_no].finditer(padded_text):
                yield _Match(
                    *np.searchsorted(space_offsets, match.span()).tolist(), rule_no
                )

    def _resolve(self, matches: list[_Match], n_words: int) -> set[_Match]:
        outermost_spans, max_end = set(), 0
        for start, end, _ in sorted(
            matches, key=lambda match: (match.start, -match.end)
        ):
            if end > max_end:
                outermost_spans.add((start, end))
                max_end = end

        def precedence_key(match: _Match) -> tuple:
            priority = self._rules[match.rule_no].priority
            return -priority, match.start - match.end, match.rule_no, match.start

        accepted = set()
        is_covered = np.zeros(n_words, bool)
        for match in sorted(matches, key=precedence_key):
            if (
                match[:2] in outermost_spans
                and not is_covered[match.start : match.end].any()
            ):
                is_covered[match.start : match.end] = True
                accepted.add(match)
        return accepted
