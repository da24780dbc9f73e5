"""Exact spatiotemporal range join that scales to arbitrarily dense areas.

A *site* is a distinct (`kind`, `day`, `x`, `y`) with a `weight`; day and coordinates are integers.
A location thus has one site per kind and day, regardless of its event count. Sites are indexed by
period and square grid *cell*, and each emits a *probe* row for every cell that its search circle
intersects. A *clique* is a cell small enough that all its sites are within range of each other.

Probes are compared pairwise only with the sites of sparse cells. A *full* cell, one above the site
threshold, is resolved in aggregate if possible, and is otherwise subdivided into 16 cells. Only a
circle's boundary is refined, which avoids an all-pairs comparison in dense areas.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, explode, expr, lit, shiftright

from blotter.operators.grouping import first_per_group
from blotter.operators.joins import lookup_join, union_all
from blotter.storage.scratch import materialize

SITE_COLUMNS = ["kind", "day", "x", "y"]
_NEIGHBOR_COLUMNS = ["near_day", "near_x", "near_y", "near_weight"]
_CELL_KEY = ["kind", "period", "cell_x", "cell_y"]
_OWN_CLIQUE_KEY = ["own_period", "own_column", "own_row"]
_NEIGHBOR_CLIQUE_KEY = ["period", "near_column", "near_row"]
_LINK_COLUMNS = ["kind", *_OWN_CLIQUE_KEY, *_NEIGHBOR_CLIQUE_KEY]

# Cells are 2**bits wide. Subdividing a full cell reduces `bits` by this amount.
_SUBDIVISION_BITS = 2

# Maps (probes, candidate sites, cell bits) for full cells to (matches, unresolved probes).
_CellResolver = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class ProximityJoin:
    """Joins each site to sites of the same kind within `radius` and 0 to `days` days earlier.

    A cell with more than `cell_sites` sites is full. Materialize the input, as it is read repeatedly.
    """

    radius: int
    days: int
    cell_sites: int = 128

    def __post_init__(self) -> None:
        if self.radius < 2 or not 1 <= self.days <= self.cell_sites:
            raise ValueError("Need a radius of at least 2 and 1 <= days <= cell_sites")

    def neighbors(self, sites: DataFrame) -> DataFrame:
        """Return each site with its neighbors' `near_day` and `near_weight`, including self-matches.

        A full cell entirely within the radius yields one row per day, with the summed weight.
        """
        sparse_pairs, resolved = self._search(sites, self._take_covered)
        return union_all([sparse_pairs, *resolved]).select(
            *SITE_COLUMNS, "near_day", "near_weight"
        )

    def clique(self) -> Column:
        """Return the clique ID of a site."""
        return _build_clique_id(*self._own_clique().values())

    def links(self, sites: DataFrame) -> DataFrame:
        """Return ID pairs of cliques that have sites within range of each other.

        One matching site pair is enough, so the search between two cliques stops at the first match.
        """
        sparse_pairs, resolved = self._search(sites, self._find_witnesses)
        pairs = union_all([self._links_of(sparse_pairs), *resolved])
        cliques_differ = " OR ".join(
            map("{} != {}".format, _OWN_CLIQUE_KEY, _NEIGHBOR_CLIQUE_KEY)
        )
        edges = pairs.where(cliques_differ).distinct()
        return edges.select(
            _build_clique_id(*_OWN_CLIQUE_KEY), _build_clique_id(*_NEIGHBOR_CLIQUE_KEY)
        )

    def _search(
        self, sites: DataFrame, resolve_cells: _CellResolver
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the matching pairs from sparse cells and the `resolve_cells` results for full cells."""
        bits = self._clique_bits + _SUBDIVISION_BITS
        candidates = sites.select(*SITE_COLUMNS, "weight").toDF(
            "kind", *_NEIGHBOR_COLUMNS
        )
        probes = self._first_probes(sites, bits)
        sparse_pairs, resolved = [], []
        while True:
            candidates = candidates.withColumns(self._cell_of_near(bits))
            full_cells = materialize(
                candidates.groupBy(*_CELL_KEY)
                .count()
                .where(f"count > {self.cell_sites}")
            )
            if full_cells.isEmpty():
                sparse_pairs.append(
                    self._compare(probes, candidates, beside_crowds=bool(sparse_pairs))
                )
                return union_all(sparse_pairs), resolved
            sparse_candidates, candidates = _split_by_full_cells(
                candidates, full_cells, "near_x"
            )
            sparse_probes, probes = _split_by_full_cells(probes, full_cells, "x")
            sparse_pairs.append(
                self._compare(sparse_probes, sparse_candidates, beside_crowds=True)
            )
            if bits <= self._clique_bits:
                matches, probes = resolve_cells(probes, candidates, bits)
                resolved.append(matches)

            step_bits = min(_SUBDIVISION_BITS, bits)
            bits, splits = bits - step_bits, 2**step_bits
            subcell_ranges = (
                f"sequence({splits} * cell_{c}, {splits} * (cell_{c} + 1) - 1)"
                for c in "xy"
            )
            probes = self._reach(probes, bits, *subcell_ranges)

    def _take_covered(
        self, probes: DataFrame, candidates: DataFrame, bits: int
    ) -> tuple[DataFrame, DataFrame]:
        """Resolve cells entirely within a probe's radius using their total weight per day."""
        is_covered = self._covers_cell(bits)
        daily_weights = candidates.groupBy(*_CELL_KEY, "near_day").agg(
            F.sum("near_weight").alias("near_weight")
        )
        return self._with_days(probes.where(is_covered), daily_weights), probes.where(
            ~is_covered
        )

    def _find_witnesses(
        self, probes: DataFrame, candidates: DataFrame, bits: int
    ) -> tuple[DataFrame, DataFrame]:
        """Link cliques using one sampled site per cell and day, then prune the probes between them."""
        hash_order = [F.hash("near_x", "near_y"), "near_x", "near_y"]
        sampled_sites = first_per_group(
            candidates, [*_CELL_KEY, "near_day"], hash_order
        )
        matches = self._with_days(probes, sampled_sites).where(self._is_close())
        links = materialize(self._links_of(matches).distinct())

        boundary_probes = probes.where(~self._covers_cell(bits))
        keyed_probes = self._with_link(
            boundary_probes, "cell", self._clique_bits - bits
        )
        flagged = lookup_join(
            keyed_probes,
            links.withColumn("found", lit(True)),
            _LINK_COLUMNS,
            spread_by=["x"],
        )
        return links, flagged.where("found IS NULL").select(*probes.columns)

    def _compare(
        self, probes: DataFrame, candidates: DataFrame, beside_crowds: bool
    ) -> DataFrame:
        """Join probes to in-range sites in sparse cells. Probes are skewed next to dense areas."""
        # Spark's sort before a join is fast only if the first join key has high cardinality.
        sort_prefix = expr("shiftleft(period, 40) ^ shiftleft(cell_x, 20) ^ cell_y")
        probes, candidates = (
            df.withColumn("lead", sort_prefix) for df in (probes, candidates)
        )
        if beside_crowds:
            pairs = lookup_join(
                probes, candidates, ["lead", *_CELL_KEY], "inner", spread_by=["x"]
            )
        else:
            pairs = probes.join(candidates, ["lead", *_CELL_KEY])
        return pairs.where(self._is_recent() & self._is_close())

    def _with_days(self, probes: DataFrame, daily_df: DataFrame) -> DataFrame:
        """Join probes to `daily_df` (one row per cell and day) within the lookback window."""
        joined = lookup_join(
            probes, materialize(daily_df), _CELL_KEY, "inner", spread_by=["x"]
        )
        return joined.where(self._is_recent())

    def _links_of(self, pairs: DataFrame) -> DataFrame:
        return self._with_link(pairs, "near", self._clique_bits).select(*_LINK_COLUMNS)

    def _with_link(self, probes: DataFrame, prefix: str, bits: int) -> DataFrame:
        """Add `_LINK_COLUMNS`, shifting `<prefix>_x` and `<prefix>_y` by `bits` to the clique grid."""
        column, row = (shiftright(f"{prefix}_{c}", bits) for c in "xy")
        return probes.withColumns(
            self._own_clique() | {"near_column": column, "near_row": row}
        )

    def _first_probes(self, sites: DataFrame, bits: int) -> DataFrame:
        period = self._period("day")
        cell_ranges = (
            f"sequence(({c} - {self.radius}) >> {bits}, ({c} + {self.radius}) >> {bits})"
            for c in "xy"
        )
        site_periods = sites.select(
            *SITE_COLUMNS, explode(array(period - 1, period)).alias("period")
        )
        return self._reach(site_periods, bits, *cell_ranges)

    def _reach(
        self, probes: DataFrame, bits: int, x_range: str, y_range: str
    ) -> DataFrame:
        """Explode each probe into the cells in the given ranges that its search circle intersects."""
        axis_distances = (
            f"greatest({lo} - {c}, {c} - {hi}, 0)"
            for c, lo, hi in _get_cell_bounds(bits)
        )
        return (
            probes.withColumn("cell_x", explode(expr(x_range)))
            .withColumn("cell_y", explode(expr(y_range)))
            .where(self._within(*axis_distances))
        )

    @property
    def _clique_bits(self) -> int:
        """Log2 of the width of the largest cell whose diagonal is within the radius."""
        return math.isqrt(self.radius**2 // 2).bit_length() - 1

    def _own_clique(self) -> dict[str, Column]:
        cell_coords = (shiftright(c, self._clique_bits) for c in "xy")
        return dict(
            zip(_OWN_CLIQUE_KEY, (self._period("day"), *cell_coords), strict=True)
        )

    def _cell_of_near(self, bits: int) -> dict[str, Column]:
        cell_coords = {f"cell_{c}": shiftright(f"near_{c}", bits) for c in "xy"}
        return {"period": self._period("near_day")} | cell_coords

    def _period(self, day_col: str) -> Column:
        return expr(f"floor({day_col} / {self.days})")

    def _is_recent(self) -> Column:
        return expr(f"day - near_day BETWEEN 0 AND {self.days}")

    def _is_close(self) -> Column:
        return self._within("x - near_x", "y - near_y")

    def _covers_cell(self, bits: int) -> Column:
        return self._within(
            *(
                f"greatest({c} - {lo}, {hi} - {c})"
                for c, lo, hi in _get_cell_bounds(bits)
            )
        )

    def _within(self, dx: str, dy: str) -> Column:
        """Check if an offset is within the radius, using doubles or, near the boundary, decimals."""
        approx_sq = f"CAST({dx} AS DOUBLE) * ({dx}) + CAST({dy} AS DOUBLE) * ({dy})"
        exact_sq = " + ".join(f"CAST({d} AS DECIMAL(19,0)) * ({d})" for d in (dx, dy))
        radius_sq = self.radius**2
        return expr(
            f"CASE WHEN {approx_sq} > {radius_sq * (1 + 1e-9):.15e} THEN false"
            f" WHEN {approx_sq} < {radius_sq * (1 - 1e-9):.15e} THEN true ELSE {exact_sq} <= {radius_sq}BD END"
        )


def _build_clique_id(*key_columns: Column | str) -> Column:
    return concat_ws("|", *key_columns, "kind")


def _split_by_full_cells(
    df: DataFrame, full_cells: DataFrame, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows outside and inside `full_cells`, materializing the latter for the next pass."""
    flagged = lookup_join(df, full_cells, _CELL_KEY, spread_by=[spread_by])
    full_cell_rows = materialize(flagged.where("count IS NOT NULL").drop("count"))
    return flagged.where("count IS NULL").drop("count"), full_cell_rows


def _get_cell_bounds(bits: int) -> list[tuple[str, str, str]]:
    """Return each axis name with SQL expressions for the probed cell's min and max coordinate."""
    return [
        (c, f"cell_{c} * {2**bits}", f"((cell_{c} + 1) * {2**bits} - 1)") for c in "xy"
    ]
