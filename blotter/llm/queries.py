"""Reports that each run one operator over the full `documents` table in a data directory.

Each takes `(spark, data_dir)`. They return counts and digests instead of texts and token ids, so
the output is small enough to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from blotter.llm.documents import document_id, to_hex64, read_documents, text_bytes
from blotter.llm.license_rules import BASE_PHRASES
from blotter.llm.licenses import with_licenses
from blotter.llm.mixing import mix_sources, estimate_token_count
from blotter.llm.near_dedup import near_duplicate_groups
from blotter.llm.packing import pack_pieces
from blotter.llm.quality import judge_documents
from blotter.llm.secrets import KINDS, STRONG_PARTS, with_secrets
from blotter.llm.sharding import assign_shards, place, build_uniform_layout, add_shard
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.suffix_dedup import remove_repeated_bytes
from blotter.llm.tokens import cut_into_pieces
from blotter.storage.scratch import materialize

N_SHARDS = 40
RECORD_HEADER_BYTES = 16


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group within Hamming distance 2."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex64("fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, per-source boilerplate counts and filter result."""
    results = judge_documents(read_documents(spark, data_dir))
    n_lines = size("boilerplate_lines").cast("bigint")
    return results.withColumn("n_boilerplate_lines", n_lines).drop("boilerplate_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 35-word span that occurs more than once."""
    deduped = remove_repeated_passages(
        _read_ids_and_texts(spark, data_dir), keep_first=False
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample of a corpus-sized mixture that weights the sources more evenly."""
    docs = read_documents(spark, data_dir)
    source = col("source").cast("string")
    token_counts = materialize(
        docs.select(document_id(), source, estimate_token_count().alias("n_tokens"))
    )
    return mix_sources(token_counts, tokens=col("n_tokens"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential parts as kind:start:end, and a digest of the strong ones.

    A strong part's span covers the full match, so an assignment's span starts at the variable name.
    """
    strong_kinds = [part.kind for part in STRONG_PARTS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        start = when(secret.kind.isin(*strong_kinds), secret.match_start).otherwise(
            secret.start
        )
        kind_no = array_position(lit(KINDS), secret.kind)
        span = concat_ws(":", secret.kind, start, secret.end)
        return struct(
            start.alias("start"), kind_no.alias("kind_no"), span.alias("span")
        )

    def format_spans(parts: Column) -> Column:
        return array_join(sort_array(transform(parts, to_sortable_span))["span"], ",")

    linked_secrets = F.filter("secrets", lambda secret: size(secret["partners"]) > 0)
    return with_secrets(_read_ids_and_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(linked_secrets).cast("bigint").alias("n_linked"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences."""
    return build_packing_plan(read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = cut_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses.

    The four base phrases are counted even when a longer match takes precedence.
    """
    phrases = [phrase for _, _, phrase in BASE_PHRASES]
    base_matches = F.filter(
        "detections", lambda detection: detection["pattern"].isin(phrases)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return with_licenses(_read_ids_and_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 200-byte span that occurs more than once."""
    return remove_repeated_bytes(
        _read_ids_and_texts(spark, data_dir), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's id-based placement in 40 shards, and its shard after scaling to 41."""
    layout = build_uniform_layout(N_SHARDS)
    records = read_documents(spark, data_dir).select(
        document_id(),
        (length(text_bytes()).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(materialize(records), layout).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        place(col("doc_id"), add_shard(layout))["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def _read_ids_and_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select(document_id(), "text")
