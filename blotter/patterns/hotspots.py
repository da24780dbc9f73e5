"""Hot spots: contiguous areas with incident density well above average."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, struct

from blotter.jobs import job
from blotter.models.staging import HAS_XY_COORDINATES, read_valid
from blotter.operators.components import with_component_totals
from blotter.storage.scratch import materialize

# Edges are undirected, so only four of a cell's eight neighbors need to be checked.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_dense_clusters(
    valid_df: DataFrame, cell_feet: int = 2000, density_factor: int = 2
) -> DataFrame:
    """Cluster cells with at least `density_factor` times the mean incident count of non-empty cells.

    Dense cells that share a side or corner form a cluster, identified by its minimum (x, y) cell.
    """
    cell_exprs = (
        f"CAST(floor({c}_coordinate / {cell_feet:d}) AS BIGINT) AS cell_{c}"
        for c in "xy"
    )
    incident_cells = valid_df.where(HAS_XY_COORDINATES).selectExpr(*cell_exprs)
    cells = materialize(
        incident_cells.groupBy("cell_x", "cell_y").agg(count("*").alias("incidents"))
    )
    threshold = cells.selectExpr(
        f"({density_factor:d} * sum(incidents) + count(*) - 1) DIV nullif(count(*), 0)"
    )
    dense_cells = cells.where(col("incidents") >= threshold.first()[0]).withColumn(
        "node", _build_cell_id(0, 0)
    )

    neighbor_id = explode(
        array(*(_build_cell_id(*offset) for offset in _FORWARD_NEIGHBOR_OFFSETS))
    )
    edges = dense_cells.select(col("node").alias("origin"), neighbor_id.alias("node"))
    aggregates = {
        "lowest": F.min(struct("cell_x", "cell_y")),
        "cluster_cells": count("*"),
        "cluster_incidents": F.sum("incidents"),
    }
    clustered = with_component_totals(
        dense_cells, edges.join(dense_cells, "node", "left_semi"), aggregates
    )
    return clustered.selectExpr(
        *cells.columns,
        "lowest.cell_x AS cluster_x",
        "lowest.cell_y AS cluster_y",
        "cluster_cells",
        "cluster_incidents",
    )


@job
def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot spots in the current extract, with one row per grid cell."""
    return find_dense_clusters(read_valid(spark, data_dir))


def _build_cell_id(dx: int, dy: int) -> Column:
    """Build the ID of the cell at offset (`dx`, `dy`) from the row's cell."""
    return expr(f"concat_ws(',', cell_x + {dx}, cell_y + {dy})")
