"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    signum,
    struct,
    xxhash64,
)

from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize

_HASH_BITS = 62


def stratified_sample(
    df: DataFrame, strata: Sequence[str], every: int, seed: int
) -> DataFrame:
    """Sample 1 in `every` rows per stratum, rounded up, and add `stratum_units` and `drawn_units`.

    Input rows must be distinct. The rows with the lowest seeded hashes are selected, so the sample
    is independent of row order and partitioning.

    This avoids sorting entire strata (based on Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", 2013). Hashes are counted in bands that double in width with distance from
    the expected cutoff. Bands below the actual cutoff are included in full. Only the band containing
    the cutoff is ranked, and its size is about the square root of the stratum's row count.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 64 - _HASH_BITS)
    offset = row_hash - 2**_HASH_BITS // every
    band = signum(offset).cast("int") * floor(log2(F.abs(offset) + 1))
    hashed = materialize(df).withColumns(
        {"_stratum": struct(*strata), "_draw": row_hash, "_band": band}
    )
    cutoffs = materialize(_compute_stratum_cutoffs(hashed, every))
    candidates = lookup_join(
        hashed, cutoffs, ["_stratum"], "inner", spread_by=["_draw"]
    )

    rank = row_number().over(
        Window.partitionBy("_stratum").orderBy("_draw", *df.columns)
    )
    ranked = candidates.where("_band = _last_band").withColumn("_rank", rank)
    columns = [*df.columns, "stratum_units", "drawn_units"]
    below_cutoff_band = candidates.where("_band < _last_band").select(*columns)
    return below_cutoff_band.union(ranked.where("_rank <= _quota").select(*columns))


def _compute_stratum_cutoffs(hashed: DataFrame, every: int) -> DataFrame:
    """Return each stratum's cutoff band (`_last_band`) and the row count to take from it (`_quota`)."""
    stratum_window = Window.partitionBy("_stratum")
    return (
        hashed.groupBy("_stratum", "_band")
        .count()
        .withColumn("stratum_units", F.sum("count").over(stratum_window))
        .withColumn(
            "drawn_units", expr(f"(stratum_units + {every - 1:d}) DIV {every:d}")
        )
        .withColumn("_through", F.sum("count").over(stratum_window.orderBy("_band")))
        .withColumn("_quota", expr("drawn_units - (_through - count)"))
        .where("_quota BETWEEN 1 AND count")
        .selectExpr(
            "_stratum", "stratum_units", "drawn_units", "_band AS _last_band", "_quota"
        )
    )
