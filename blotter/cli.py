"""Load, build, test and report on a star schema of police incidents."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blotter import tables
from blotter.incremental.backfill import reload_years, write_partitioned_by_year
from blotter.incremental.star import refresh_star
from blotter.incremental.upsert import upsert
from blotter.jobs import all_jobs
from blotter.models.staging import FIRST_YEAR
from blotter.models.star import PublishedStarSchema
from blotter.plans.build import Build, BuildError, read_build_log
from blotter.plans.loading import load_csv_files, refresh_raw
from blotter.quality.monitoring import get_last_publish_times, get_table_sizes
from blotter.quality.suite import check_warehouse
from blotter.reports import cube, offenses, periods, places
from blotter.session import get_session
from blotter.sources.csv import read_text_lines
from blotter.sources.inputs import (
    DELIVERIES,
    create_stream_reader,
    read_input,
    stream_input,
)
from blotter.sources.schemas import SchemaMismatchError
from blotter.storage.table import MissingTableError
from blotter.storage.warehouse import DEFAULT_NAMESPACES, TableName, Warehouse
from blotter.streaming.alerts import ArrestChanges, ViolentAlerts
from blotter.streaming.bursts import BlockBursts
from blotter.streaming.counts import DailyDistrictCounts, QualityMonitor
from blotter.streaming.ingest import CsvLoader, DeliveryStager, IncidentMerger

STAR_REPORTS = {
    report.__name__: report
    for report in (
        periods.daily_totals,
        periods.period_totals,
        periods.weekday_totals,
        periods.year_to_date,
        offenses.category_rates,
        offenses.categories_by_year,
        offenses.leading_types,
        offenses.case_mix,
        places.place_categories,
        places.area_hierarchy,
        places.district_years,
        places.busiest_blocks,
        cube.summary_cube,
    )
}
_DELIVERY_STREAMS = {
    kind.name: kind
    for kind in (
        DeliveryStager,
        IncidentMerger,
        DailyDistrictCounts,
        QualityMonitor,
        BlockBursts,
    )
}
_STREAMS_AFTER_EXTRACT = {kind.name: kind for kind in (ViolentAlerts, ArrestChanges)}


def load(args: Namespace) -> int:
    """Replace the raw table by a full extract."""
    warehouse = _build_warehouse(args)
    if args.format == "csv":
        raw = load_csv_files(warehouse, args.path)
    else:
        raw = refresh_raw(warehouse, warehouse.spark.read.parquet(args.path))
    print(f"Loaded {raw.count()} rows")
    return 0


def build(args: Namespace) -> int:
    """Build the star, or some of its layers and models, from the raw table."""
    options = {
        name: getattr(args, name) for name in ("first_year", "strict", "cluster_fact")
    }
    planned = Build(_build_warehouse(args), **options)
    if args.resume:
        planned = replace(planned, build_id=args.resume)
    print(f"Build {planned.build_id}")
    try:
        runs, code = planned.run(*args.selection), 0
    except BuildError as error:
        runs, code = error.runs, 1
    for run in runs:
        print(
            f"{run.model_name:18} {run.status:8} {run.seconds:7.1f} s  {run.message or ''}"
        )
    return code


def test(args: Namespace) -> int:
    """Run the data tests; the exit code is 1 if any fails."""
    warehouse = _build_warehouse(args)
    report = check_warehouse(warehouse, *args.selectors)
    for one, outcome in report.outcomes.items():
        print(f"{outcome.status:5} {one}: {outcome.failures}")
        if outcome.failures and args.offenders:
            one.offenders(PublishedStarSchema(warehouse)).show(args.offenders)
    return 0 if report.passed else 1


def status(args: Namespace) -> int:
    """Show the size of every stored table and when it was last published."""
    warehouse = _build_warehouse(args)
    get_table_sizes(warehouse).show(100, truncate=False)
    get_last_publish_times(warehouse).show(100, truncate=False)
    return 0


def log(args: Namespace) -> int:
    """Show the status and duration of the models in past builds, latest first."""
    return _output_result(
        read_build_log(_build_warehouse(args)).orderBy("started_at", ascending=False),
        args,
    )


def report(args: Namespace) -> int:
    """Run a dashboard query on the published star."""
    return _output_result(
        STAR_REPORTS[args.name](PublishedStarSchema(_build_warehouse(args))), args
    )


def refresh(args: Namespace) -> int:
    """Apply the new deliveries of a data folder to an incrementally kept star."""
    warehouse = _build_warehouse(args)
    extract = read_input(warehouse.spark, args.data_dir)
    refresh_star(
        warehouse, extract, read_input(warehouse.spark, args.data_dir, DELIVERIES)
    )
    warehouse.register_all()
    return 0


def merge(args: Namespace) -> int:
    """Merge the new deliveries of a data folder into the table of current incidents."""
    warehouse = _build_warehouse(args)
    extract = read_input(warehouse.spark, args.data_dir)
    upsert(warehouse, extract, read_input(warehouse.spark, args.data_dir, DELIVERIES))
    warehouse.register(tables.CURRENT_INCIDENTS)
    return 0


def backfill(args: Namespace) -> int:
    """Reload some years of the stored staging table from the raw table; the first run loads all."""
    warehouse = _build_warehouse(args)
    if warehouse.table(tables.STAGED_BY_YEAR).exists():
        reload_years(warehouse, warehouse.read(tables.RAW), args.first, args.last)
    else:
        write_partitioned_by_year(warehouse, warehouse.read(tables.RAW))
    return 0


def compact(args: Namespace) -> int:
    """Rewrite a table of many increments as one folder, and list the folders that may now go."""
    warehouse = _build_warehouse(args)
    name = TableName(args.layer, args.table)
    warehouse.table(name).compact()
    warehouse.register(name)
    print(*warehouse.table(name).unused_folders(), sep="\n")
    return 0


def stream(args: Namespace) -> int:
    """Follow a landing folder of CSV files, or the deliveries of a data folder."""
    warehouse = _build_warehouse(args)
    spark = warehouse.spark
    if args.name == CsvLoader.name:
        follower = CsvLoader(warehouse)
        rows = read_text_lines(
            create_stream_reader(spark, args.files_per_batch), args.folder
        )
    else:
        rows = stream_input(spark, args.folder, DELIVERIES, args.files_per_batch)
        if args.name in _DELIVERY_STREAMS:
            follower = _DELIVERY_STREAMS[args.name](warehouse)
        else:
            follower = _STREAMS_AFTER_EXTRACT[args.name](
                warehouse, read_input(spark, args.folder)
            )
    follower.start(rows, args.every).awaitTermination()
    warehouse.register_all()
    return 0


def run(args: Namespace) -> int:
    """Run one job on a data folder, without touching any warehouse."""
    return _output_result(
        all_jobs()[args.name](_get_or_create_session(), args.data_dir), args
    )


def jobs(args: Namespace) -> int:
    """List the jobs."""
    for name, function in all_jobs().items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Exits with 1 if a build or data test fails, and with 2 if it can't start."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args)
    except (MissingTableError, SchemaMismatchError) as error:
        print(f"blotter: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="root folder, on shared storage"
    )
    stored.add_argument(
        "--namespace", action="append", default=[], metavar="LAYER=NAME"
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--output", help="a new folder for the result as Parquet")
    shown.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *parents: argparse.ArgumentParser) -> Callable:
        about = {"help": command.__doc__, "description": command.__doc__}
        subparser = commands.add_parser(command.__name__, parents=parents, **about)
        subparser.set_defaults(command=command)
        return subparser.add_argument

    argument = add(load, stored)
    argument("path")
    argument("--format", choices=["csv", "parquet"], default="csv")

    argument = add(build, stored)
    argument(
        "selection", nargs="*", help="staging, dimensions, facts, or names of models"
    )
    argument("--first-year", type=int, default=FIRST_YEAR)
    argument(
        "--strict", action="store_true", help="fail on any unreadable time or number"
    )
    argument(
        "--cluster-fact", action="store_true", help="give each fact file its own days"
    )
    argument(
        "--resume", metavar="BUILD_ID", help="keep the models that this build finished"
    )

    argument = add(test, stored)
    argument("selectors", nargs="*", help="such as model:dim_case or test_type:unique")
    argument(
        "--offenders",
        type=int,
        default=0,
        help="offending rows to show per failing test",
    )

    add(status, stored)
    add(log, stored, shown)
    add(report, stored, shown)("name", choices=STAR_REPORTS)
    add(refresh, stored)("data_dir")
    add(merge, stored)("data_dir")

    argument = add(backfill, stored)
    argument("first", type=int)
    argument("last", type=int)

    argument = add(compact, stored)
    argument("layer", choices=DEFAULT_NAMESPACES)
    argument("table")

    argument = add(stream, stored)
    argument(
        "name", choices=[CsvLoader.name, *_DELIVERY_STREAMS, *_STREAMS_AFTER_EXTRACT]
    )
    argument("folder")
    argument(
        "--every", help="such as '1 minute'; without it, stop once nothing is left"
    )
    argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )

    argument = add(run, shown)
    argument("name", choices=all_jobs(), metavar="name")
    argument("data_dir")

    add(jobs)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _build_warehouse(args: Namespace) -> Warehouse:
    namespaces = dict(route.partition("=")[::2] for route in args.namespace)
    return Warehouse(_get_or_create_session(), args.warehouse, namespaces)


def _output_result(result: DataFrame, args: Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
