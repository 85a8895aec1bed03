"""Command-line interface. Exits with status 1 if any table fails to copy or any object fails to cut over."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull
from pyspark.sql.types import StructType

from lakeferry.functions.locations import in_container_folder, under_folder
from lakeferry.functions.naming import UNCLONED
from lakeferry.operators.copy_store import CopyStore
from lakeferry.operators.cutover import rollback_statements, write_script
from lakeferry.operators.inventory import filter_databases_in_scope
from lakeferry.plans.launch import Launch
from lakeferry.plans.live_catalog import CatalogPlan, migrate_catalog, plan_catalog
from lakeferry.plans.migration import (
    MigrationStore,
    build_launch_cutover,
    load_scope,
    resume_launch,
    run_launch,
)
from lakeferry.plans.reporting import HISTORY_TABLES, report_launch
from lakeferry.plans.switch import apply_cutover
from lakeferry.queries import defaults
from lakeferry.queries.index import JOBS
from lakeferry.session import build_session
from lakeferry.sources.catalog import list_databases
from lakeferry.sources.feeds import UNLIMITED_FILE_AGE, read_folder_stream
from lakeferry.sources.lake import SCHEMAS, Lake
from lakeferry.sources.literals import local_rows
from lakeferry.sources.metadata_db import MetadataConnection
from lakeferry.sources.requests import WORKERS
from lakeferry.sources.storage import Storage, escape_glob
from lakeferry.streaming.commits import FileArrivals, FileMirror, WriteBursts
from lakeferry.streaming.job import StreamJob
from lakeferry.streaming.outcomes import FailureRates, RetryQueue
from lakeferry.streaming.row_copy import RowCopy

# Source lake tables for each stream.
STREAM_FEEDS = {
    "row-copy": ["lake_rows"],
    "retry-queue": ["copy_outcomes"],
    "failure-rates": ["copy_outcomes"],
    "write-bursts": ["file_log"],
    "file-mirror": ["file_log"],
    "file-arrivals": ["file_log", "storage_listing"],
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    return options.command(build_session(options.local_cores), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeferry", description="Move fleets of lake tables with Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    migrate_parser = subparsers.add_parser(
        "migrate", help="migrate an exported lake and write the cutover script"
    )
    migrate_parser.set_defaults(command=_run_migrate)
    migrate_parser.add_argument(
        "--lake", required=True, help="folder with the lake's tables"
    )
    _add_launch_options(migrate_parser)
    migrate_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish a stopped launch of the same run date",
    )
    migrate_parser.add_argument(
        "--waves", type=int, default=1, help="store progress this many times on the way"
    )
    migrate_parser.add_argument(
        "--refresh",
        action="store_true",
        help="update the copies that the lake's listing has",
    )
    migrate_parser.add_argument(
        "--in-container",
        action="store_true",
        help="copy to the target locations, not into the site",
    )

    catalog_parser = subparsers.add_parser(
        "migrate-catalog", help="migrate tables of the session's catalog likewise"
    )
    catalog_parser.set_defaults(command=_run_migrate_catalog)
    catalog_parser.add_argument(
        "--lake", help="folder with the metadata tables that give the scope"
    )
    catalog_parser.add_argument(
        "--database", action="append", help="migrate this database, whatever the scope"
    )
    _add_launch_options(catalog_parser)
    storage_group = catalog_parser.add_mutually_exclusive_group()
    storage_group.add_argument(
        "--target-folder",
        help="copy to FOLDER/database/table instead of the target container",
    )
    storage_group.add_argument(
        "--root",
        help="the containers are folders in ROOT: copy ROOT/PATH to ROOT/CONTAINER/PATH",
    )
    action_group = catalog_parser.add_mutually_exclusive_group()
    action_group.add_argument(
        "--list-only",
        action="store_true",
        help="show what would be copied where, and change nothing",
    )
    action_group.add_argument(
        "--switch",
        action="store_true",
        help="point the catalog at the copies right after copying",
    )
    catalog_parser.add_argument(
        "--workers", type=int, default=WORKERS, help="tables to copy at a time"
    )

    cutover_parser = subparsers.add_parser(
        "cutover", help="check or apply a written cutover or rollback script"
    )
    cutover_parser.set_defaults(command=_run_cutover)
    cutover_parser.add_argument(
        "script", help="the folder that the script was written to"
    )
    cutover_parser.add_argument(
        "--apply", action="store_true", help="change the catalog; without it, a dry run"
    )

    job_summaries = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    job = subparsers.add_parser(
        "job",
        help="run a ready-made report or check",
        epilog=f"jobs:\n{job_summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.set_defaults(command=_run_job)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("--lake", required=True, help="folder with the lake's tables")
    job.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, show the first rows",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="a parameter of the job, such as output=FOLDER for what it stores; lists are separated by commas",
    )

    follow_parser = subparsers.add_parser(
        "follow", help="run a stream over the files that arrive in the lake's tables"
    )
    follow_parser.set_defaults(command=_run_stream)
    follow_parser.add_argument("stream", choices=STREAM_FEEDS)
    follow_parser.add_argument(
        "--lake",
        required=True,
        help="folder with the lake's tables, each a folder itself",
    )
    follow_parser.add_argument(
        "--site",
        required=True,
        help="folder for progress and results; kept between starts",
    )
    follow_parser.add_argument("--target-container", default=defaults.NEW_CONTAINER)
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    follow_parser.add_argument("--files-per-batch", type=int, default=1000)
    follow_parser.add_argument(
        "--max-file-age",
        default=UNLIMITED_FILE_AGE,
        help="such as 30d: forget and ignore files older than that",
    )
    return parser


def _add_launch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--site",
        required=True,
        help="folder for audits, progress and scripts; kept between launches",
    )
    parser.add_argument("--target-container", required=True)
    parser.add_argument("--type-of-data", default=defaults.TYPE_OF_DATA)
    parser.add_argument(
        "--schema",
        default=defaults.SCHEMA,
        help="chooses development or production databases",
    )
    parser.add_argument(
        "--mode",
        default="all",
        help=f"'{UNCLONED}' re-runs the failures of the run date",
    )
    parser.add_argument(
        "--run-date", default=f"{datetime.now(UTC):%Y-%m-%d}", help="the launch's label"
    )
    parser.add_argument(
        "--config",
        help="JSON that names the metadata database, to get the scope from there",
    )
    parser.add_argument(
        "--secrets",
        default="/run/secrets",
        help="folder with a file SCOPE/NAME per vault entry",
    )
    parser.add_argument(
        "--report-to",
        metavar="LAKE",
        help="add the launch and its outcomes to this lake's history",
    )


def _build_launch(spark: SparkSession, options: argparse.Namespace) -> Launch:
    """Build a launch from the CLI options, failing fast on values that would cause an error hours into the run."""
    launch = Launch(
        options.schema,
        options.mode,
        options.run_date,
        options.target_container,
        options.type_of_data,
    )
    try:
        launch.check()
        if options.report_to:
            Lake(spark, options.report_to).check_appendable(*HISTORY_TABLES)
    except (ValueError, NotADirectoryError) as error:
        raise SystemExit(str(error)) from None
    return launch


def _get_metadata_connection(
    spark: SparkSession, options: argparse.Namespace
) -> MetadataConnection | None:
    def read_secret(scope: str, name: str) -> str:
        return Path(options.secrets, scope, name).read_text().rstrip("\n")

    return (
        MetadataConnection.from_config(spark, options.config, read_secret)
        if options.config
        else None
    )


def _run_migrate(spark: SparkSession, options: argparse.Namespace) -> int:
    lake = Lake(spark, options.lake)
    store = MigrationStore(
        spark, options.site, CopyStore() if options.in_container else None
    )
    launch = _build_launch(spark, options)
    connection = _get_metadata_connection(spark, options)
    launch_fn = resume_launch if options.resume else run_launch
    report = launch_fn(
        lake,
        store,
        launch,
        connection=connection,
        waves=options.waves,
        refresh=options.refresh,
    )
    statements = build_launch_cutover(
        lake, launch, report, store.copies, connection=connection
    )
    return _finalize_launch(
        options, launch, report, statements, rollback_statements(report)
    )


def _run_migrate_catalog(spark: SparkSession, options: argparse.Namespace) -> int:
    store = MigrationStore(spark, options.site)
    launch = _build_launch(spark, options)
    if options.database:
        databases = local_rows(
            spark, [{"db_name": name} for name in options.database], "db_name string"
        )
    elif options.lake or options.config:
        scope = load_scope(
            Lake(spark, options.lake),
            launch.type_of_data,
            _get_metadata_connection(spark, options),
        )
        databases = filter_databases_in_scope(
            list_databases(spark), scope, launch.suffix_set
        )
    else:
        raise SystemExit(
            "Name the databases with --database, or their metadata with --lake or --config."
        )
    placement = under_folder(options.target_folder) if options.target_folder else None
    container_folder = None
    if options.root:
        root = Storage(spark, options.root).qualified(options.root)
        placement = in_container_folder(root, launch.target_container)
        container_folder = f"{root}/{launch.target_container}"
    if options.list_only:
        return _show_plan(
            plan_catalog(databases, launch, store.audits, placement, options.workers)
        )
    migration = migrate_catalog(
        databases, launch, store.audits, placement, options.workers, container_folder
    )
    exit_code = _finalize_launch(
        options, launch, migration.report, migration.statements, migration.rollback
    )
    return (
        max(exit_code, _show_cutover_results(migration.switch(), is_applied=True))
        if options.switch
        else exit_code
    )


def _show_plan(plan: CatalogPlan) -> int:
    for row in plan.databases.orderBy("db_name").toLocalIterator():
        print(
            row.db_name,
            row.db_location,
            "absent" if row.db_error else row.target_folder,
            sep="\t",
        )
    for row in plan.tables.orderBy("full_name").toLocalIterator():
        print(
            row.full_name,
            row.table_location,
            row.obstacle or row.target_folder,
            sep="\t",
        )
    return 0


def _finalize_launch(
    options: argparse.Namespace,
    launch: Launch,
    report: DataFrame,
    statements: DataFrame,
    rollback: DataFrame,
) -> int:
    for script_type, script in {"cutover": statements, "rollback": rollback}.items():
        folder = f"{options.site}/{script_type}/{launch.run_time:%Y%m%dT%H%M%S%f}"
        write_script(script, folder)
        print(f"The {script_type} script is in {folder}")
    if options.report_to:
        report_launch(Lake(report.sparkSession, options.report_to), launch, report)
    outcome_counts = (
        report.groupBy("status", "outcome")
        .count()
        .orderBy("status", "outcome")
        .collect()
    )
    for status, outcome, table_count in outcome_counts:
        print(f"{status:<9} {outcome:<13} {table_count:>9}")
    print(f"Took {datetime.now(UTC) - launch.run_time}")
    return int(any(status == UNCLONED for status, _, _ in outcome_counts))


def _run_cutover(spark: SparkSession, options: argparse.Namespace) -> int:
    statements = spark.read.parquet(escape_glob(f"{options.script}/statements"))
    location_col = (
        "old_location" if "old_location" in statements.columns else "new_location"
    )
    return _show_cutover_results(
        apply_cutover(statements, location_col, dry_run=not options.apply),
        options.apply,
    )


def _show_cutover_results(results: DataFrame, is_applied: bool) -> int:
    for failed_row in results.filter(isnotnull("error_reason")).toLocalIterator():
        print(f"{failed_row.object_name}: {failed_row.error_reason.splitlines()[0]}")
    object_count, applied_count, failed_count = results.select(
        count("*"), count_if("applied"), count("error_reason")
    ).first()
    print(
        f"{object_count} objects: {applied_count} switched, {failed_count} failed{'' if is_applied else ' (dry run)'}"
    )
    return int(failed_count > 0)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.name]
    parameters = inspect.signature(job).parameters.values()
    param_defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    overrides = {
        name: text
        for name, _, text in (setting.partition("=") for setting in options.set)
    }
    if unknown_params := overrides.keys() - param_defaults.keys():
        raise SystemExit(
            f"{options.name} has no parameter {min(unknown_params)}. It takes: {', '.join(param_defaults) or 'none'}"
        )

    result = job(
        spark,
        options.lake,
        **{
            name: _parse_param_value(text, like=param_defaults[name])
            for name, text in overrides.items()
        },
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return 0


def _parse_param_value(text: str, like: object) -> object:
    """Parse ``text`` to the type of the parameter default ``like``. Naive timestamps are treated as UTC."""
    if isinstance(like, tuple):
        return tuple(_parse_param_value(item, like[0]) for item in text.split(","))
    if isinstance(like, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return int(text) if isinstance(like, int) else text


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    lake = Lake(spark, options.lake)
    job = _build_stream_job(
        spark,
        options.stream,
        f"{options.site}/streams/{options.stream}",
        options.target_container,
    )
    input_streams = [
        read_folder_stream(
            spark,
            lake.path(table),
            SCHEMAS[table],
            options.files_per_batch,
            options.max_file_age,
        )
        for table in STREAM_FEEDS[options.stream]
    ]
    job.start(*input_streams, every=options.every).awaitTermination()
    print(f"Caught up. Results: {job.folder}")
    return 0


def _build_stream_job(
    spark: SparkSession, name: str, folder: str, target_container: str
) -> StreamJob:
    match name:
        case "row-copy":
            return RowCopy(
                spark,
                folder,
                StructType.fromDDL(SCHEMAS["lake_rows"]),
                partition_by=["load_date"],
            )
        case "retry-queue":
            return RetryQueue(spark, folder)
        case "failure-rates":
            return FailureRates(spark, folder)
        case "write-bursts":
            return WriteBursts(spark, folder)
        case "file-mirror":
            return FileMirror(spark, folder, target_container)
        case "file-arrivals":
            return FileArrivals(spark, folder, target_container)
    raise ValueError(f"Unknown stream: {name}")
