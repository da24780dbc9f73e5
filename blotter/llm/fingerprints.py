"""Weighted SimHash fingerprints and Hamming neighbor search, using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from blotter.llm.documents import (
    document_id,
    let,
    stored,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize

HAMMING_RADIUS = 3
TILE_SIZE = 1_000

# A term's weight is its length times its frequency. Both are capped so that the short, common
# words in a long text don't dominate the fingerprint.
_MAX_TERM_LENGTH = 12
_MAX_TERM_FREQUENCY = 3
_LENGTH_BITS = 4


def fingerprint_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a 64-bit SimHash `fingerprint` of each document's full text.

    A term is a lowercased run of letters and digits. Each fingerprint bit is the weighted majority
    of that bit across the term hashes, with ties resolving to 0. Identical texts have identical
    fingerprints, and a null text or one without terms gets 0. Null ids and duplicate rows are
    preserved. Texts can be any length, since only their per-bit weight sums are shuffled.
    """
    doc_terms = docs.select(
        struct(*keep).alias("row"),
        spark_partition_id().alias("origin"),
        xxhash64(sanitize_text()).alias("text_hash"),
        _hash_terms(sanitize_text()).alias("terms"),
    )
    weighted_terms = doc_terms.select(
        "row", "origin", "text_hash", posexplode_outer("terms")
    ).withColumns(
        {
            "bits": xxhash64("col"),
            "weight": expr(f"coalesce(col, 0) & {2**_LENGTH_BITS - 1}"),
        }
    )
    bit_weight_sums = (
        f"sum(weight & shiftright(shiftleft(bits, {63 - bit}), 63))"
        for bit in range(64)
    )
    majority_bits = (
        f"IF(2 * {total} > sum(weight), shiftleft(1L, {bit}), 0)"
        for bit, total in enumerate(bit_weight_sums)
    )
    aggregated = weighted_terms.groupBy("row", "origin", "text_hash").agg(
        expr(" | ".join(majority_bits)).alias("fingerprint"),
        count_if(coalesce("pos", lit(0)) == 0).alias("n_rows"),
    )
    with_duplicates = aggregated.withColumn("copy", explode(sequence(lit(1), "n_rows")))
    return unnest_columns(with_duplicates, "fingerprint")


def estimate_cosine_similarity(left_col: str, right_col: str) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' term weights from their fingerprints."""
    return greatest(
        cos(_hamming_distance(left_col, right_col) * math.pi / 64), lit(0.0)
    )


def with_neighbors(fingerprinted: DataFrame, radius: int = HAMMING_RADIUS) -> DataFrame:
    """Add near-duplicate statistics to rows that have a `doc_id` and a `fingerprint`.

    `n_near` counts the other rows within Hamming distance `radius`, including duplicates.
    `first_near_id` is the minimum id among those rows and the row itself. Both are null for a null
    fingerprint. The input is read twice.
    """
    nested = nest_columns(
        fingerprinted, fingerprint=col("fingerprint"), doc_id=document_id()
    )
    neighbor_stats = _aggregate_neighbors(nested.drop("row"), radius)
    joined = lookup_join(nested, neighbor_stats, ["fingerprint"], spread_by=["doc_id"])
    return unnest_columns(joined, "n_near", "first_near_id")


@stored
def near_fingerprints(
    distinct_fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each pair of distinct fingerprints within Hamming distance `radius` exactly once.

    The output columns are `one`, `other` and `distance`.

    The 64 bits are split into `radius` + `key_blocks` blocks, so a matching pair agrees on at least
    `key_blocks` of them. Each combination of that many blocks is the key of one hash table: by
    default, 20 tables with keys of about 32 bits. Only fingerprints in the same bucket are
    compared, and a pair is emitted only by the first table in which it collides. To handle skew,
    the comparisons in large buckets are split into square tiles.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > 64:
        raise ValueError("The radius and the blocks of a key must fit into 64 bits")
    masks = expr(
        f"array({', '.join(f'{mask}L' for mask in _build_key_masks(radius, key_blocks))})"
    )
    entries = distinct_fingerprints.select(
        "fingerprint", posexplode(masks).alias("table_no", "mask")
    )
    entries = entries.selectExpr("fingerprint", "table_no", "fingerprint & mask AS key")
    bucket_sizes = entries.groupBy("table_no", "key").count().where("count > 1")
    band_counts = materialize(
        bucket_sizes.selectExpr(
            "table_no", "key", f"ceil(count / {tile_size}) AS bands"
        )
    )
    banded = lookup_join(
        entries, band_counts, ["table_no", "key"], "inner", spread_by=["fingerprint"]
    )
    banded = materialize(
        banded.withColumn("band", pmod(xxhash64("fingerprint"), "bands"))
    )

    def explode_tiles(
        alias: str, band_axis: str, replica_axis: str, replica_range: str
    ) -> DataFrame:
        tile_exprs = (
            f"band AS {band_axis}",
            f"explode(sequence({replica_range})) AS {replica_axis}",
        )
        return banded.selectExpr(
            "table_no", "key", f"fingerprint AS {alias}", *tile_exprs
        )

    left = explode_tiles("one", "x", "y", "band, bands - 1")
    right = explode_tiles("other", "y", "x", "0L, band")
    diff_bits = col("one").bitwiseXOR(col("other"))
    first_table = array_position(
        transform(masks, lambda m: m.bitwiseAND(diff_bits) == 0), True
    )
    is_first_occurrence = expr("x < y OR one < other") & (
        first_table == col("table_no") + 1
    )
    return (
        left.join(right, ["table_no", "key", "x", "y"])
        .where((_hamming_distance("one", "other") <= radius) & is_first_occurrence)
        .select("one", "other", _hamming_distance("one", "other").alias("distance"))
    )


@stored
def _aggregate_neighbors(fingerprinted: DataFrame, radius: int) -> DataFrame:
    grouped = fingerprinted.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    exact_groups = materialize(
        grouped.agg(count("*").alias("size"), F.min("doc_id").alias("first"))
    )
    symmetric_pairs = near_fingerprints(exact_groups, radius).selectExpr(
        "stack(2, one, other, other, one) AS (center, fingerprint)"
    )
    neighbor_groups = symmetric_pairs.join(exact_groups, "fingerprint").select(
        "center", "size", "first"
    )
    return (
        exact_groups.union(neighbor_groups)
        .groupBy("fingerprint")
        .agg((F.sum("size") - 1).alias("n_near"), F.min("first").alias("first_near_id"))
    )


def _hash_terms(text: Column) -> Column:
    """Hash each term occurrence up to the frequency cap, packing its length into the low bits."""

    def encode_term(word: Column) -> Column:
        length = least(F.length(word), lit(_MAX_TERM_LENGTH))
        return shiftleft(xxhash64(word), _LENGTH_BITS).bitwiseOR(length)

    def cap_frequency(terms: Column) -> Column:
        return F.filter(
            terms, lambda term, i: ~term.eqNullSafe(get(terms, i - _MAX_TERM_FREQUENCY))
        )

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return let(sort_array(transform(words, encode_term)), cap_frequency)


def _build_key_masks(radius: int, key_blocks: int) -> list[int]:
    n_blocks = radius + key_blocks
    bounds = pairwise(64 * block // n_blocks for block in range(n_blocks + 1))
    masks = map(
        sum, combinations([2**high - 2**low for low, high in bounds], key_blocks)
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))
