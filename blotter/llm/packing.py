"""Pack pieces into as few training sequences as possible using bulk-synchronous best fit.

Best-fit decreasing assigns each piece, longest first, to the smallest gap it fits. Here each pass
does that for all pending pieces at once, opens new sequences for the longest unmatched pieces, and
updates the gaps. Typical corpora take five to ten passes regardless of size.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from blotter.llm.documents import stored, unnest_columns, nest_columns
from blotter.llm.tokens import SEQUENCE_TOKENS
from blotter.operators.joins import union_all
from blotter.storage.scratch import materialize

# Each pass opens sequences for pieces longer than this fraction of the longest pending piece.
# Shorter pieces fill the resulting gaps later. A higher value packs slightly tighter in more passes.
_NEW_SEQUENCE_SHARE = 0.7

# (length, piece count) pairs in descending length order, with at most one entry per length.
_LengthHistogram = list[tuple[int, int]]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Each sequence holds at most `capacity` tokens, contiguous from offset 0, longest piece first.
    Sequence ids are arbitrary. Each row is placed once, so duplicate rows are separate pieces, and
    equal-length pieces follow input order. Other columns pass through, and empty input returns
    no rows. Raises ValueError if a length is null or out of range.
    """
    length = col("length").cast("bigint")
    indexed = materialize(
        nest_columns(pieces, piece_no=monotonically_increasing_id(), length=length)
    )
    placements = _compute_placements(indexed.drop("row"), capacity)
    return unnest_columns(indexed.join(placements, "piece_no"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token `ids` and `pieces` metadata."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("held")
    )
    return sequences.select(
        "sequence_id",
        aggregate("held.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("held", lambda x: x.dropFields("ids")).alias("pieces"),
    )


@stored
def _compute_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    is_valid = col("length").between(1, capacity)
    n_invalid, max_piece_no = pieces.agg(
        F.count("*") - count_if(is_valid), F.max("piece_no")
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    # Two pieces longer than half the capacity cannot share a sequence, so they skip matching.
    is_long = 2 * col("length") > capacity
    placed = [pieces.where(is_long).withColumn("sequence_id", col("piece_no"))]
    open_sequences = placed[0].drop("piece_no")
    pending = pieces.where(~is_long)
    histogram = _collect_length_histogram(pending)
    next_id = (max_piece_no or 0) + 1
    while histogram:
        assignments = materialize(
            _match_pieces_to_slots(
                pending, _build_candidate_slots(open_sequences, histogram, capacity)
            )
        )
        histogram = _collect_length_histogram(assignments.where("sequence_id IS NULL"))
        n_sequences, pieces_per_seq = _plan_new_sequences(histogram, capacity)
        new_sequence_id = expr(
            f"IF(rank < {n_sequences * pieces_per_seq}, {next_id} + rank DIV {pieces_per_seq}, NULL)"
        )
        assignments = assignments.withColumn(
            "sequence_id", coalesce("sequence_id", new_sequence_id)
        ).drop("rank")
        placed.append(assignments.where("sequence_id IS NOT NULL"))
        pending = assignments.where("sequence_id IS NULL")
        histogram = _drop_longest_pieces(histogram, n_sequences * pieces_per_seq)
        next_id = next_id + n_sequences
        if histogram:
            combined = open_sequences.unionByName(placed[-1].drop("piece_no"))
            totals = combined.groupBy("sequence_id").agg(
                F.sum("length").alias("length")
            )
            open_sequences = materialize(
                totals.where(col("length") + histogram[-1][0] <= capacity)
            )

    running_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "piece_no"
    )
    offset = F.sum("length").over(running_window) - col("length")
    return union_all(placed).select("piece_no", "sequence_id", offset.alias("offset"))


def _build_candidate_slots(
    open_sequences: DataFrame, histogram: _LengthHistogram, capacity: int
) -> DataFrame:
    """Return each open sequence's `gap`, once per pending piece it is guaranteed to fit.

    If slots would outnumber pieces, each gap's slot count is scaled down proportionally. A gap that
    fits the shortest piece always gets at least one slot.
    """
    longest = histogram[0][0]
    shortest = histogram[-1][0]
    gaps = open_sequences.selectExpr("sequence_id", f"{capacity} - length AS gap")
    gaps = gaps.where(col("gap") >= shortest)
    slots_per_gap = expr(f"gap DIV {longest}")
    total_slots = gaps.agg(F.sum(slots_per_gap)).first()[0] or 1
    scale = min(1.0, sum(count for _, count in histogram) / total_slots)
    n_slots = greatest(ceil(slots_per_gap * scale), lit(1)).cast("int")
    return gaps.select(
        "sequence_id", explode(array_repeat("gap", n_slots)).alias("gap")
    )


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each piece the `sequence_id` of the smallest free slot that fits it.

    In descending length order, each slot is pushed onto a stack and each piece pops the top slot.
    Stack height is a prefix sum, computed per range partition and offset by the preceding totals.
    A piece matches the preceding slot at the same height, so pieces competing for a gap get the
    next larger ones in rank order. Each height has at most one piece and one slot of each size.

    Unmatched pieces have successively lower heights from 0, which give their `rank`.
    """
    events = pending.selectExpr("length", "-1 AS step", "piece_no AS id").union(
        slots.selectExpr("gap", "1", "sequence_id")
    )
    sort_keys = [desc("length"), desc("step"), "id"]
    # Range boundaries are resampled per query, so materialize to give both reads the same partitions.
    partitioned = materialize(
        events.repartitionByRange(*sort_keys).withColumn("no", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("no").sum("step").collect())
    prefix_sums = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals))), initial=0
    )
    partition_offset = expr(
        f"array({', '.join(f'{total}L' for total in prefix_sums)})[no]"
    )

    running_window = (
        Window.partitionBy("no")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_piece = col("step") < 0
    height = (
        partition_offset + F.sum("step").over(running_window) + is_piece.cast("int")
    )
    sequence_id = lag(when(~is_piece, col("id"))).over(
        Window.partitionBy("height").orderBy(*sort_keys)
    )
    matched = (
        partitioned.withColumn("height", height)
        .withColumn("sequence_id", sequence_id)
        .where(is_piece)
    )
    return matched.selectExpr(
        "id AS piece_no", "length", "sequence_id", "-height AS rank"
    )


def _collect_length_histogram(pieces: DataFrame) -> _LengthHistogram:
    return sorted(map(tuple, pieces.groupBy("length").count().collect()), reverse=True)


def _plan_new_sequences(histogram: _LengthHistogram, capacity: int) -> tuple[int, int]:
    """Return a lower bound on new sequences for the longest pieces, and the pieces per sequence."""
    if not histogram:
        return 0, 1
    longest = histogram[0][0]
    pieces_per_seq = capacity // longest
    n_in_size_class = sum(
        count for length, count in histogram if capacity // length == pieces_per_seq
    )
    n_tokens = sum(
        length * count
        for length, count in histogram
        if length > _NEW_SEQUENCE_SHARE * longest
    )
    return (
        max(
            math.ceil(n_in_size_class / pieces_per_seq), math.ceil(n_tokens / capacity)
        ),
        pieces_per_seq,
    )


def _drop_longest_pieces(
    histogram: _LengthHistogram, n_pieces: int
) -> _LengthHistogram:
    cumulative_counts = accumulate(count for _, count in histogram)
    return [
        (length, min(count, cumulative - n_pieces))
        for (length, count), cumulative in zip(
            histogram, cumulative_counts, strict=True
        )
        if cumulative > n_pieces
    ]
