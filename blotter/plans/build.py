"""Build the star schema from the raw table: staging, then the dimensions, then the fact table."""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from blotter import tables
from blotter.jobs import job
from blotter.models import staging
from blotter.models.audit import with_audit_timestamp
from blotter.models.cases import case_dimension
from blotter.models.crime_types import crime_type_dimension
from blotter.models.dates import date_dimension
from blotter.models.fact import (
    FACT_COLUMNS,
    build_fact_from_dimensions,
    publish_fact,
    require_unique,
)
from blotter.models.locations import location_dimension
from blotter.operators.joins import union_all
from blotter.session import run_concurrently
from blotter.sources.inputs import PRIOR_EXTRACT
from blotter.storage.folder import Folder
from blotter.storage.scratch import passing_steps
from blotter.storage.table import Validator
from blotter.storage.warehouse import TableName, Warehouse

BUILT = "built"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"

# A stage depends only on the raw table and earlier stages, so its models can run concurrently.
_BUILD_STAGES = (
    (tables.STAGED,),
    (
        tables.UNPARSEABLE_DATES,
        tables.DIM_DATE,
        tables.DIM_CRIME_TYPE,
        tables.DIM_CASE,
        tables.DIM_LOCATION,
    ),
    (tables.FACT,),
)
_DIMENSION_BUILDERS = {
    tables.DIM_CRIME_TYPE: crime_type_dimension,
    tables.DIM_LOCATION: location_dimension,
    tables.DIM_CASE: case_dimension,
}
_VALIDATORS = {tables.DIM_DATE: require_unique("date_key")}
_LOG_SCHEMA = (
    "build_id string, model_name string, status string, started_at timestamp, seconds double,"
    " message string"
)

_DataFrameFactory = Callable[[], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRun:
    """The result of one model in a build run."""

    build_id: str
    model_name: str
    status: str
    started_at: str
    seconds: float
    message: str | None = None


class BuildError(RuntimeError):
    """Raised when a model fails. `runs` records which models were built and which were skipped."""

    def __init__(self, runs: list[ModelRun]) -> None:
        failed = next(run for run in runs if run.status == FAILED)
        super().__init__(
            f"Build {failed.build_id} failed in {failed.model_name}: {failed.message}"
        )
        self.runs = runs


@dataclass(frozen=True)
class Build:
    """A resumable warehouse build that replaces each model atomically.

    Published models are tagged with the build ID, raw table version and first year. Rerunning a
    build with the same ID therefore resumes it: models already built from the same input are kept.
    `gates` holds validators that run after a table is written but before it is visible to readers,
    and reject it by raising; by default `date_key` must be unique.
    """

    warehouse: Warehouse
    build_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    first_year: int = staging.FIRST_YEAR
    strict: bool = False
    as_of: date | None = None
    cluster_fact: bool = False
    gates: Mapping[TableName, Validator] = field(default_factory=dict)
    threads: int = 8

    def run(self, *selection: str) -> list[ModelRun]:
        """Build the selected layers and models (all by default). No model starts after a failure."""
        selected = _resolve_selection(selection)
        invalidates_location_keys = (
            tables.DIM_LOCATION in selected and tables.FACT not in selected
        )
        if (
            invalidates_location_keys
            and self.warehouse.table(tables.FACT).manifest().key
        ):
            raise ValueError(
                "This star is kept by refreshes; its locations can't be renumbered"
            )
        runs: list[ModelRun] = []
        errors: list[Exception] = []
        with passing_steps(self.warehouse.spark):
            run_model = partial(self._attempt, self._staged_rows(selected), errors)
            for stage in _BUILD_STAGES:
                tasks = (
                    partial(run_model, model) for model in stage if model in selected
                )
                runs += run_concurrently(
                    self.warehouse.spark, *tasks, threads=self.threads
                )
        if errors:
            raise BuildError(runs) from errors[0]
        return runs

    def _staged_rows(self, selected: set[TableName]) -> _DataFrameFactory:
        """Return a thread-safe loader that parses the raw table on first use.

        Typed rows shared between readers are stored in the warehouse, so a restart can reuse them.
        """
        has_one_reader = (
            tables.FACT not in selected and len(selected & {*_DIMENSION_BUILDERS}) < 2
        )
        lock = threading.Lock()

        @cache
        def load_typed_rows() -> DataFrame:
            view = self.warehouse.read(tables.STAGED)
            typed_table = self.warehouse.table(tables.TYPED_ROWS)
            tag = f"{self._tag()}/view-{self.warehouse.table(tables.STAGED).manifest().version}"
            if not self._is_finished(tables.TYPED_ROWS, tag):
                if has_one_reader:
                    return view
                typed_table.replace(view, tag=tag)
            return typed_table.read()

        def get_staged() -> DataFrame:
            with lock:
                return load_typed_rows()

        return get_staged

    def _attempt(
        self, get_staged: _DataFrameFactory, errors: list[Exception], model: TableName
    ) -> ModelRun:
        started_at = datetime.now(timezone.utc).isoformat()
        timer_start = time.monotonic()
        tag = self._tag()
        status, message = BUILT, None
        if errors:
            status = SKIPPED
        elif self._is_finished(model, tag):
            status = KEPT
        else:
            try:
                self._publish(model, get_staged, tag)
            except Exception as error:
                errors.append(error)
                status, message = FAILED, str(error).partition("\n")[0]
        seconds = time.monotonic() - timer_start
        _log.info(
            "Build %s: %s %s in %.1f s", self.build_id, model.name, status, seconds
        )
        run = ModelRun(self.build_id, model.name, status, started_at, seconds, message)
        _get_log_folder(self.warehouse).create_text(
            f"{uuid.uuid4().hex}.json", json.dumps(asdict(run))
        )
        return run

    def _tag(self) -> str:
        raw_version = self.warehouse.table(tables.RAW).manifest().version
        return f"{self.build_id}/raw-{raw_version}/from-{self.first_year}"

    def _is_finished(self, model: TableName, tag: str) -> bool:
        return self.warehouse.table(model).manifest().tag == tag

    def _publish(
        self, model: TableName, get_staged: _DataFrameFactory, tag: str
    ) -> None:
        options = {"gate": self.gates.get(model, _VALIDATORS.get(model)), "tag": tag}
        if model == tables.STAGED:
            staging.publish_staging(self.warehouse, self.first_year, self.strict, tag)
        elif model == tables.UNPARSEABLE_DATES:
            staging.quarantine_dates(self.warehouse, tag)
        elif model == tables.FACT:
            publish_fact(
                self.warehouse,
                self._fact(get_staged(), tag),
                self.cluster_fact,
                **options,
            )
        elif model == tables.DIM_DATE:
            self.warehouse.publish(
                model, date_dimension(self.warehouse.spark, self.as_of), **options
            )
        else:
            self.warehouse.publish(
                model,
                with_audit_timestamp(_DIMENSION_BUILDERS[model](get_staged())),
                **options,
            )

    def _fact(self, staged_df: DataFrame, tag: str) -> DataFrame:
        read = self.warehouse.read
        case_dim_is_current = self._is_finished(tables.DIM_CASE, tag)
        return build_fact_from_dimensions(
            staged_df,
            locations=read(tables.DIM_LOCATION),
            crime_types=read(tables.DIM_CRIME_TYPE),
            cases=None if case_dim_is_current else read(tables.DIM_CASE),
        )


def read_build_log(warehouse: Warehouse) -> DataFrame:
    """Read the status and duration of every logged model run."""
    return warehouse.spark.read.schema(_LOG_SCHEMA).json(_get_log_folder(warehouse).uri)


def summarize_models(warehouse: Warehouse) -> DataFrame:
    """Return the layer, schema, materialization and row count of each of the six models."""

    def summarize(model: TableName) -> DataFrame:
        return warehouse.read(model).agg(
            lit(model.name).alias("model_name"),
            lit(model.layer).alias("layer"),
            lit(warehouse.namespaces[model.layer]).alias("schema_name"),
            lit("view" if model == tables.STAGED else "table").alias("materialized"),
            count("*").alias("row_count"),
        )

    return union_all(map(summarize, tables.STAR_MODELS))


def build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the full star schema in a scratch warehouse from the current extract in `data_dir`."""
    warehouse = staging.register_extract_as_raw(Warehouse.scratch(spark), data_dir)
    Build(warehouse).run()
    return warehouse


@job
def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the six models from the current extract, and return a summary of each."""
    return summarize_models(build_scratch_warehouse(spark, data_dir))


@job
def rebuild_fact_layer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current fact table against the prior extract's dimensions; unmatched keys are null."""
    warehouse = Warehouse.scratch(spark)
    Build(staging.register_extract_as_raw(warehouse, data_dir, PRIOR_EXTRACT)).run(
        "staging", "dimensions"
    )
    Build(staging.register_extract_as_raw(warehouse, data_dir)).run("facts")
    return warehouse.read(tables.FACT).select(*FACT_COLUMNS)


def _resolve_selection(selection: tuple[str, ...]) -> set[TableName]:
    selected = set() if selection else set(tables.STAR_MODELS)
    for selector in selection:
        matches = {
            model
            for model in tables.STAR_MODELS
            if selector in (model.layer, model.name)
        }
        if not matches:
            raise ValueError(f"{selector!r} is neither a layer nor a model")
        selected |= matches
    return (
        selected | {tables.UNPARSEABLE_DATES} if tables.STAGED in selected else selected
    )


def _get_log_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/build-log")
