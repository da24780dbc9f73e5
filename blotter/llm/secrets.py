"""Detect credentials and link their related parts, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from blotter.llm.documents import (
    document_key,
    let,
    merge_spans,
    stored,
    text_bytes,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize

MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class CredentialPart(NamedTuple):
    """Detection rule for one kind of credential part.

    Group 1 of `pattern` captures the value and must end the match. `clues` is a substring
    prefilter: a text that contains none of them cannot match, so the regex is skipped.
    """

    kind: str
    role: str
    pattern: str
    clues: tuple[str, ...] = ("",)
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_MARKERS = (":", "=")
_URL_MARKERS = ("://",)
_BASE64 = "[A-Za-z0-9+/]"
_HOST = r"[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

# Always reported. A "secret" is explicitly labeled as one; a "blob" only looks random.
STRONG_PARTS = (
    CredentialPart(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_MARKERS,
        min_length=6,
    ),
    CredentialPart("access", "identifier", r"(AKIA[A-Z0-9]{16,})", ("AKIA",)),
    CredentialPart("hex", "blob", r"([0-9a-f]{24,})"),
)

# Reported only when a part with a complementary role is nearby.
WEAK_SECRETS = (
    CredentialPart(
        "pass",
        "secret",
        r"(?i)(?<![a-z])(?:pwd?|pass(?:phrase)?|credentials?|(?:secret|access|account)_?key)"
        rf"""{_ASSIGNMENT}([^\s"',;\[]{{4,}})""",
        _ASSIGNMENT_MARKERS,
    ),
    CredentialPart(
        "urlpass", "secret", r"://[^\s:/@]+:([^\s/@\[]+)(?=@)", _URL_MARKERS
    ),
    CredentialPart(
        "key",
        "blob",
        rf"(?<!{_BASE64})(?={_BASE64}{{40}})(?={_BASE64}*?[A-Z])(?={_BASE64}*?[a-z])"
        rf"({_BASE64}+={{0,2}})",
    ),
)
WEAK_PARTNERS = (
    CredentialPart(
        "user",
        "identifier",
        r"(?i)(?<![a-z])(?:(?:user|account)(?:_?(?:name|id))?|login|uid|(?:client|app|key)_?id)"
        rf"{_ASSIGNMENT}([\w.@-]+\w)",
        _ASSIGNMENT_MARKERS,
    ),
    CredentialPart(
        "urluser", "identifier", r"://([^\s:/@\[]+)(?=:[^\s/@]+@)", _URL_MARKERS
    ),
    CredentialPart("session", "identifier", r"(ASIA[A-Z0-9]{16,})", ("ASIA",)),
    CredentialPart(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?!\w+://)({_HOST})",
        _ASSIGNMENT_MARKERS,
    ),
    CredentialPart(
        "urlhost", "endpoint", rf"://(?:[^\s/@]*@)?+({_HOST})", _URL_MARKERS
    ),
)
COMPLEMENTARY_ROLES = (
    ("identifier", "secret"),
    ("identifier", "blob"),
    ("endpoint", "secret"),
)

# A scope ends at an empty line, a [section] header or a line of dashes.
_SCOPE_END = CredentialPart(
    "scope_end", "scope_end", r"(\n)(?=[ \t\r]*\n|\[[\w .-]{1,80}\]\r?\n|---)"
)
_PARTS = (*STRONG_PARTS, *WEAK_SECRETS, *WEAK_PARTNERS, _SCOPE_END)
KINDS = [part.kind for part in _PARTS if part is not _SCOPE_END]

# Offsets are tracked in both code points and bytes, using these column name prefixes.
_LENGTH_FUNCTIONS = {"": F.length, "byte_": octet_length}


def with_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add a `secrets` array of the credential parts found in each document's full text.

    Each part has a `kind`, a `role`, the `start` and `end` of its value in code points, and the
    start offsets of its `partners`: parts with a complementary role in the same scope, at most
    `max_distance` code points away. `match_start` is the offset of the full match, including any
    name the value is assigned to. Parts are sorted by start, then by the order of `KINDS`. Matches
    of the same kind are leftmost and non-overlapping.

    All rows are preserved, including duplicates and null ids. Null or empty text yields an empty
    array. There is no limit on text length.
    """
    finding = struct(
        "start", "part_no", "end", "kind", "role", "partners", "match_start"
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("part_no")
    )

    def collect_findings(findings: DataFrame) -> DataFrame:
        return findings.groupBy("key").agg(sorted_findings.alias("secrets"))

    joined = _with_findings(docs, max_distance, collect_findings)
    return unnest_columns(joined, secrets=coalesce("secrets", array()))


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the parts that `with_secrets` detects in `text` with `placeholder`.

    Overlapping or adjacent parts share one placeholder. All rows are preserved, and text that is
    null or has no findings is unchanged.
    """

    def merge_byte_spans(findings: DataFrame) -> DataFrame:
        byte_spans = findings.selectExpr(
            "key", "byte_start AS start", "byte_end AS end"
        )
        return merge_spans(byte_spans, "key")

    def redact(body: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(body, start + 1, end - start).cast("string")

        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", F.length(body))
        return array_join(zip_with(starts, ends, slice_text), placeholder)

    # Slice by byte offset, since seeking to a code point scans the text from the start.
    text = let(text_bytes("row.text"), redact)
    joined = _with_findings(docs, max_distance, merge_byte_spans)
    return unnest_columns(
        joined, text=when(isnull("spans"), col("row.text")).otherwise(text)
    )


def _with_findings(
    docs: DataFrame, max_distance: int, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Nest the documents with `nest_columns` and join their findings, aggregated per key.

    `docs` is read twice.
    """
    if max_distance < 1:
        raise ValueError("Parts are linked over at least one code point")
    scanned = materialize(_scan_documents(docs))
    findings = aggregate(_build_findings(scanned, max_distance))
    return lookup_join(
        nest_columns(docs, key=document_key()), findings, ["key"], skewed_like=scanned
    )


@stored
def _build_findings(scanned: DataFrame, max_distance: int) -> DataFrame:
    parts = materialize(_extract_candidates(scanned))
    linked = parts.join(
        _find_nearby_partners(parts, max_distance), ["key", "part_no", "start"], "left"
    )
    is_strong = col("part_no") < len(STRONG_PARTS)
    findings = linked.where(is_strong | isnotnull("partners"))
    return findings.withColumn("partners", coalesce("partners", array())).drop("scope")


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `key` and `matches`. Matches record lengths, never the matched text."""

    def add_partner_matches(primary_matches: Column) -> Column:
        context_matches = _matches([*WEAK_PARTNERS, _SCOPE_END])
        return when(size(primary_matches) > 0, concat(primary_matches, context_matches))

    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    matches = let(_matches([*STRONG_PARTS, *WEAK_SECRETS]), add_partner_matches)
    return texts.select("key", matches.alias("matches"))


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate match, with its offsets and scope."""
    matches = scanned.select("key", inline("matches")).distinct()

    def get_part_field(field: str) -> Column:
        return lit([getattr(part, field) for part in _PARTS])[col("part_no")]

    candidates = matches.repartition("key")
    for prefix in _LENGTH_FUNCTIONS:
        running_total = F.sum(f"{prefix}advance").over(
            Window.partitionBy("key", "part_no").orderBy("no")
        )
        end = running_total.cast("int")
        candidates = candidates.withColumns(
            {f"{prefix}start": end - col(f"{prefix}size"), f"{prefix}end": end}
        )
    is_scope_end = col("part_no") == _PARTS.index(_SCOPE_END)
    scope = count_if(is_scope_end).over(Window.partitionBy("key").orderBy("start"))
    offset_exprs = (
        "start",
        "end",
        "byte_start",
        "byte_end",
        "end - match_size AS match_start",
    )
    return (
        candidates.withColumns(
            {
                "scope": scope,
                "kind": get_part_field("kind"),
                "role": get_part_field("role"),
            }
        )
        .where(~is_scope_end & (col("size") >= get_part_field("min_length")))
        .selectExpr("key", "scope", "part_no", "kind", "role", *offset_exprs)
    )


def _matches(parts: Sequence[CredentialPart]) -> Column:
    """Return an array of the matches for `parts`.

    `size` is the length of the value. `advance` is the distance from the end of the previous match
    of the same kind to the end of this one.
    """
    text = col("text")

    def find_matches(part: CredentialPart) -> Column:
        def measure_match(match: Column, index: Column) -> Column:
            fields = {"part_no": lit(_PARTS.index(part)), "no": index}
            fields["match_size"] = F.length(match["whole"])
            for prefix, length in _LENGTH_FUNCTIONS.items():
                fields[f"{prefix}advance"] = length(match["gap"]) + length(
                    match["whole"]
                )
                fields[f"{prefix}size"] = length(match["value"])
            return struct(*(value.alias(name) for name, value in fields.items()))

        segments = arrays_zip(
            split(text, part.pattern).alias("gap"),
            regexp_extract_all(text, lit(part.pattern), 0).alias("whole"),
            regexp_extract_all(text, lit(part.pattern), 1).alias("value"),
        )
        matches = F.filter(segments, lambda segment: segment["whole"].isNotNull())
        has_match = reduce(or_, map(text.contains, part.clues)) & text.rlike(
            part.pattern
        )
        return when(has_match, transform(matches, measure_match)).otherwise(array())

    return concat(*map(find_matches, parts))


def _find_nearby_partners(parts: DataFrame, max_distance: int) -> DataFrame:
    """Find each part's partners with a binned range join.

    Bins are `max_distance` code points wide, so each can hold only a few parts.
    """
    earlier = parts.selectExpr(
        "key",
        "scope",
        f"explode(array(end DIV {max_distance}, end DIV {max_distance} + 1)) AS cell",
        "struct(part_no, role, start, end) AS one",
    )
    later = parts.selectExpr(
        "key",
        "scope",
        f"start DIV {max_distance} AS cell",
        "struct(part_no, role, start, end) AS other",
    )
    role_pairs = [
        " ".join(order) for pair in COMPLEMENTARY_ROLES for order in (pair, pair[::-1])
    ]
    links = (
        earlier.join(later, ["key", "scope", "cell"])
        .where(f"other.start BETWEEN one.end AND one.end + {max_distance}")
        .where(concat_ws(" ", "one.role", "other.role").isin(role_pairs))
        .selectExpr("key", "stack(2, one, other, other, one) AS (part, partner)")
    )
    partners = sort_array(collect_set("partner.start")).alias("partners")
    return links.groupBy("key", "part.part_no", "part.start").agg(partners)
