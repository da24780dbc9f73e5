"""Quality filters that reject short or repetitive documents and strip per-host boilerplate."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from blotter.llm.documents import (
    document_key,
    let,
    stored,
    text_bytes,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    (string.ascii_lowercase + "0" * 10).encode(),
)
_LINE_TYPE = pa.struct(
    {"line_no": pa.int32(), "line_hash": pa.int64(), "line_words": pa.int32()}
)
_PROFILE_TYPE = pa.struct(
    dict.fromkeys(COUNT_COLUMNS, pa.int64()) | {"lines": pa.list_(_LINE_TYPE)}
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in trigrams repeated within the document.

    A line is boilerplate for a host if it appears in more than `max_line_documents` documents and
    in more than `max_line_share` of that host's documents. Lines are compared after lowercasing
    ASCII, mapping digits to 0 and collapsing whitespace. Identical texts count as one document, so
    duplicating a good document doesn't turn it into boilerplate.

    A document is `depleted` if boilerplate removal leaves under `min_kept_percent` of its words.
    """

    host_column: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.01
    min_kept_percent: int = 50


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's `doc_id`, quality metrics and rule results without shuffling text.

    - `n_words`: words split on ASCII whitespace; `word_chars`: code points in those words.
    - `n_symbols`: count of `#*$%&|<>`; `n_dup_lines`: non-blank lines equal to an earlier line.
    - `n_repeat_words`: words in trigrams that occur more than once in the text.
    - `boilerplate_lines`: zero-based line numbers; `n_boilerplate_words`: words in those lines.
    - `base_failed`, `depleted`: failure flags; `kept`: true if neither is set.

    Null and empty texts have no words. Null hosts are treated as a single host. Null and duplicate
    ids are preserved, other columns are ignored, and texts may have any length.
    """
    return (
        _evaluate_quality_rules(docs, rules)
        .select("key.doc_id", "*")
        .drop("key", "host")
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_documents`, with boilerplate lines removed from `text`."""
    results = _evaluate_quality_rules(docs, rules)
    changes = results.where("NOT kept OR size(boilerplate_lines) > 0")
    changes = changes.select("key", "host", "kept", "boilerplate_lines").distinct()
    keyed_docs = nest_columns(docs, key=document_key(), host=_host_key(rules))
    joined = lookup_join(
        keyed_docs, materialize(changes), ["key", "host"], skewed_like=results
    )

    def strip_boilerplate(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(lines) - 1), "boilerplate_lines"
        )
        return array_join(transform(kept_indices, lambda line_no: lines[line_no]), "\n")

    stripped = let(split(sanitize_text("row.text"), "\n"), strip_boilerplate)
    text = when(isnull("kept"), col("row.text")).otherwise(stripped)
    return unnest_columns(joined.where("kept IS NOT FALSE"), text=text)


@stored
def _evaluate_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    profile = arrow_udf(_profile_texts, from_arrow_type(_PROFILE_TYPE))(
        text_bytes()
    ).alias("profile")
    profiled = docs.select(
        document_key().alias("key"), _host_key(rules).alias("host"), profile
    )
    profiles = materialize(profiled.select("key", "host", "profile.*"))
    lines = profiles.select("key", "host", inline("lines"))

    frequent_lines = materialize(_find_frequent_lines(profiles, lines, rules))
    boilerplate = materialize(
        lookup_join(
            lines, frequent_lines, ["host", "line_hash"], "inner", spread_by=["key"]
        )
        .distinct()
        .groupBy("key", "host")
        .agg(
            collect_list("line_no").alias("lost_lines"),
            F.sum("line_words").alias("lost_words"),
        )
    )
    n_words = col("n_words")
    n_boilerplate_words = coalesce("lost_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    depleted = 100 * (n_words - n_boilerplate_words) < rules.min_kept_percent * n_words
    return lookup_join(profiles.drop("lines"), boilerplate, ["key", "host"]).select(
        "key",
        "host",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        coalesce(sort_array("lost_lines"), array()).alias("boilerplate_lines"),
        n_boilerplate_words.alias("n_boilerplate_words"),
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the `host` and `line_hash` of lines that exceed the boilerplate thresholds.

    Distinct counts shuffle by text hash first, so hot hosts and hot lines don't cause skew.
    """
    n_texts = count_distinct("key.text_hash")
    host_counts = materialize(profiles.groupBy("host").agg(n_texts.alias("on_host")))
    line_counts = lines.groupBy("host", "line_hash").agg(n_texts.alias("with_line"))
    repeated = line_counts.where(col("with_line") > rules.max_line_documents)
    with_host_counts = lookup_join(
        repeated,
        host_counts,
        ["host"],
        "inner",
        spread_by=["line_hash"],
        skewed_like=profiles,
    )
    is_frequent = col("with_line") > rules.max_line_share * col("on_host")
    return with_host_counts.where(is_frequent).select("host", "line_hash")


def _host_key(rules: QualityRules) -> Column:
    return xxhash64(rules.host_column)


def _profile_texts(texts: pa.Array) -> pa.Array:
    return pa.array([_profile_text(text.as_py()) for text in texts], _PROFILE_TYPE)


def _profile_text(text: bytes) -> dict:
    words = text.split()
    nonblank_lines = [line for line in text.split(b"\n") if line.strip()]
    normalized_lines = enumerate(
        map(bytes.split, text.translate(_NORMALIZATION_TABLE).split(b"\n"))
    )
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_repeat_words": _count_repeated_words(words),
        "lines": [
            (line_no, xxhash.xxh3_64_intdigest(b" ".join(line)) - 2**63, len(line))
            for line_no, line in normalized_lines
            if line
        ],
    }


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})
