"""Recovery drill: inject a failure into a rebuild, check what readers see, and resume it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import tables
from blotter.jobs import job
from blotter.models.staging import register_extract_as_raw
from blotter.plans.build import BUILT, Build, BuildError, summarize_models
from blotter.quality.suite import check_warehouse
from blotter.session import create_local_df
from blotter.sources.inputs import PRIOR_EXTRACT
from blotter.storage.warehouse import TableName, Warehouse


class SimulatedFailure(RuntimeError):
    """Raised deliberately to interrupt a build during a recovery drill."""


def build_until(warehouse: Warehouse, model: TableName) -> str:
    """Build serially, fail between writing and publishing `model`, and return the build id."""

    def inject_failure(_: DataFrame) -> None:
        raise SimulatedFailure(f"Stopped while writing {model.name}")

    build = Build(warehouse, gates={model: inject_failure}, threads=1)
    try:
        build.run()
    except BuildError as error:
        if not isinstance(error.__cause__, SimulatedFailure):
            raise
    return build.build_id


@job
def resume_failed_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the prior extract, then fail and resume a rebuild from the current one.

    Returns each model's row count before the rebuild, at the failure and after the restart, and
    whether the restart had to rebuild it.
    """
    warehouse = register_extract_as_raw(
        Warehouse.scratch(spark), data_dir, PRIOR_EXTRACT
    )
    Build(warehouse).run()
    counts_before = _get_row_counts(warehouse)

    build_id = build_until(
        register_extract_as_raw(warehouse, data_dir), tables.DIM_LOCATION
    )
    counts_at_failure = _get_row_counts(warehouse)

    statuses = {run.model_name: run.status for run in Build(warehouse, build_id).run()}
    check_warehouse(warehouse)
    recovery_df = create_local_df(
        spark,
        [
            (
                name,
                counts_before[name],
                counts_at_failure[name],
                statuses[name] == BUILT,
            )
            for name in counts_before
        ],
        "model_name string, rows_before bigint, rows_at_stop bigint, rebuilt_on_restart boolean",
    )
    return recovery_df.join(summarize_models(warehouse), "model_name").selectExpr(
        "model_name",
        "rows_before",
        "rows_at_stop",
        "row_count AS rows_after",
        "rebuilt_on_restart",
    )


def _get_row_counts(warehouse: Warehouse) -> dict[str, int]:
    return dict(summarize_models(warehouse).select("model_name", "row_count").collect())
