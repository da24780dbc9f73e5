"""Mix sources with temperature sampling, using only DataFrame functions.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of
1 keeps the original distribution, and 0 weights all sources equally.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from blotter.llm.documents import (
    WORD_PATTERN,
    document_id,
    stored,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from blotter.operators.joins import lookup_join
from blotter.operators.numbering import with_row_number
from blotter.operators.running import OrderedGroups, running_sum
from blotter.storage.scratch import materialize

# Each pass over the sources evaluates every midpoint the next ten bisection steps could need.
_STEPS_PER_PASS = 2**10
_PASSES = 2


@dataclass(frozen=True)
class MixTarget:
    """Configuration for a data mixture.

    The largest exponent whose weights reach `entropy` is used. `entropy` is a fraction of the
    entropy of uniform weights, and defaults to two thirds of the way from the corpus's own value
    to 1. If that would read a source more than `max_epochs` times, the smallest exponent within
    the limit is used instead. `budget_tokens` is the size of the mixture and defaults to the corpus
    size. Documents are shuffled in blocks of about `block_tokens` tokens.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 65_536
    source_column: str = "source"
    seed: int = 0


def estimate_token_count() -> Column:
    """Estimate tokens without a tokenizer: the word count of `text` plus an end-of-document token."""
    return regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint") + 1


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row for each time a document is sampled into the mixture, adding these columns:

    - `n_tokens`: `tokens` (default: `estimate_token_count`), with nulls and values below 1 set to 1;
    - `source_weight` and `exponent`;
    - `epoch`: the zero-based pass over the document's source;
    - `block_no` and `draw`: the sort keys for reading the mixture.

    Each epoch reads a source's blocks in a new random order until its token quota is used up. The
    last block is truncated before the first document that doesn't fit, so no quota is exceeded.
    Blocks from all sources are interleaved, so the weights hold throughout the mixture.

    The result is deterministic for a given seed, regardless of partitioning. A null source is
    treated as a separate source. Rows with the same source, id (including null) and token count are
    sampled together, as if they were one long document. Empty input returns no rows.
    """
    derived_columns = {
        "source_key": struct(col(target.source_column).cast("string").alias("name")),
        "n_tokens": greatest(
            estimate_token_count() if tokens is None else tokens, lit(1)
        ).cast("long"),
    }
    sampling_key = xxhash64(lit(target.seed), document_id("row.doc_id"), "n_tokens")
    nested = nest_columns(docs, **derived_columns).withColumn("lot", sampling_key)
    doc_sizes = materialize(nested.drop("row"))
    source_totals = materialize(
        doc_sizes.groupBy("source_key").agg(F.sum("n_tokens").alias("tokens"))
    )
    source_weights = compute_source_weights(source_totals, target)

    def assign_blocks(df: DataFrame) -> DataFrame:
        skew_options = {"spread_by": ["lot"], "skewed_like": doc_sizes}
        weighted = lookup_join(
            df, source_weights, ["source_key"], "inner", **skew_options
        )
        n_blocks = ceil(col("tokens") / target.block_tokens)
        block_key = struct("source_key", pmod("lot", n_blocks).alias("no"))
        return weighted.withColumn("block", block_key)

    doc_blocks = assign_blocks(doc_sizes)
    read_plan = _plan_block_reads(doc_blocks, target.seed)
    sampled = lookup_join(
        assign_blocks(nested), read_plan, ["block"], "inner", skewed_like=doc_blocks
    )
    return unnest_columns(
        sampled.where("lot < end_lot OR end_lot IS NULL"),
        *("n_tokens", "source_weight", "exponent", "epoch", "block_no"),
        draw=xxhash64("lot", "epoch"),
    )


def compute_source_weights(source_totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add `exponent`, `source_weight` and a token `quota` to the per-source `tokens` totals."""
    n_sources, total_tokens, min_tokens = source_totals.agg(
        count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    budget = (
        (total_tokens or 0) if target.budget_tokens is None else target.budget_tokens
    )
    share = col("tokens") / (total_tokens or 1)
    exponent = norm = 1.0
    if n_sources:
        if budget > target.max_epochs * total_tokens:
            raise ValueError(
                f"{budget} tokens are more than {target.max_epochs} epochs can give"
            )
        max_entropy = math.log(n_sources)
        if target.entropy is None:
            target_entropy = (
                2 * max_entropy
                - source_totals.agg(F.sum(share * log(share))).first()[0]
            ) / 3
        else:
            target_entropy = target.entropy * max_entropy

        def is_upper_bound(grid_point: tuple[float, float, float]) -> bool:
            exponent, norm, entropy = grid_point
            required_epochs = (
                budget / min_tokens * (min_tokens / total_tokens) ** exponent / norm
            )
            return (
                entropy < target_entropy - 1e-12
                and required_epochs <= target.max_epochs
            )

        low = 0.0
        for _ in range(_PASSES):
            grid = _evaluate_exponents(source_totals, share, low, exponent)
            step = bisect_left(grid, True, 1, _STEPS_PER_PASS, key=is_upper_bound)
            low, (exponent, norm, _) = grid[step - 1][0], grid[step]

    weight = F.pow(share, exponent) / norm
    quota = F.round(weight * budget).cast("bigint")
    return source_totals.withColumns(
        {"exponent": lit(exponent), "source_weight": weight, "quota": quota}
    )


def _evaluate_exponents(
    source_totals: DataFrame, share: Column, low: float, high: float
) -> list[tuple]:
    """Return (exponent, sum of raw weights, entropy) for evenly spaced exponents in [low, high]."""
    step = explode(sequence(lit(0), lit(_STEPS_PER_PASS)))
    exponent = low + (high - low) * col("step") / _STEPS_PER_PASS
    raw_weight = F.pow(share, exponent)
    norm = F.sum(col("count") * raw_weight)
    entropy = log(norm) - F.sum(col("count") * raw_weight * log(raw_weight)) / norm
    size_counts = source_totals.groupBy("tokens").count()
    grid = size_counts.withColumn("step", step).groupBy(exponent).agg(norm, entropy)
    return sorted(map(tuple, grid.collect()))


@stored
def _plan_block_reads(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read, with `epoch`, `block_no` and an `end_lot` cutoff if truncated."""
    blocks = doc_blocks.groupBy("source_key", "block", "tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = sequence(lit(0), expr("CAST(quota DIV tokens AS INT)"))
    epoch_blocks = blocks.withColumn("epoch", explode(epochs))
    epoch_blocks = materialize(
        epoch_blocks.withColumn("turn", xxhash64(lit(seed), "epoch", "block"))
    )
    ordered_blocks = OrderedGroups.of(
        epoch_blocks, ["source_key"], ["epoch", "turn", "block"]
    )
    reads = ordered_blocks.before(spent=running_sum("size")).rows().fillna(0, "spent")
    reads = reads.withColumn("room", col("quota") - col("spent")).where("room > 0")
    progress = (col("spent") + least("size", "room") / 2) / col("quota")
    reads = with_row_number(reads, [progress, "block"], "block_no", start=0)

    partial_reads = materialize(
        reads.where("room < size").select("block", "block_no", "room")
    )
    running_totals = (
        lookup_join(
            doc_blocks.select("block", "lot", "n_tokens"),
            partial_reads,
            ["block"],
            "inner",
        )
        .groupBy("block_no", "room", "lot")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "filled", F.sum("size").over(Window.partitionBy("block_no").orderBy("lot"))
        )
    )
    cutoffs = (
        running_totals.where("filled > room")
        .groupBy("block_no")
        .agg(F.min("lot").alias("end_lot"))
    )
    return reads.join(cutoffs, "block_no", "left").select(
        "block", "epoch", "block_no", "end_lot"
    )
