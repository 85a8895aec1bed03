"""Migration of an exported lake: resolve the scope, select and copy tables, count rows and write audits."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lakeferry.functions.locations import in_container
from lakeferry.operators.attempts import latest_value, succeeded
from lakeferry.operators.audits import AuditStore, get_distinct_tables
from lakeferry.operators.copy_store import CopyStore, FolderStore
from lakeferry.operators.cutover import cutover_statements
from lakeferry.operators.fleet_copy import adopt_copies, check_tables, copy_fleet
from lakeferry.operators.inventory import (
    filter_databases_in_scope,
    find_databases_without_tables,
    get_eligible_tables,
)
from lakeferry.operators.scope import match_candidates, resolve_scope
from lakeferry.operators.skew import LookupTable, salted_join
from lakeferry.operators.upserts import latest_per_key
from lakeferry.plans.launch import Launch
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.lake import Lake
from lakeferry.sources.metadata_db import MetadataConnection, read_scope
from lakeferry.workspace import materialize

DETAIL_COLUMNS = ("table_format", "table_location", "detail_error")
REPORT_COLUMNS = (
    "status",
    "source_location",
    "target_location",
    "source_count",
    "target_count",
    "files_copied",
    "seconds",
)


class MigrationStore:
    """A folder that persists a migration's audits and progress across launches.

    Unless a ``copies`` store is given, copies are written to a subfolder that represents the target container.
    """

    def __init__(
        self, spark: SparkSession, folder: str, copies: CopyStore | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.copies = copies or FolderStore(spark, f"{folder}/copies")
        self.audits = AuditStore(spark, f"{folder}/audits")

    def progress(self, launch: Launch) -> BatchTable:
        """The outcomes of each finished wave under the launch's run date and target container."""
        progress_key = hashlib.sha256(
            f"{launch.target_container}/{launch.run_date}".encode()
        ).hexdigest()
        return BatchTable(self.spark, f"{self.folder}/progress/{progress_key}")


def load_scope(
    lake: Lake, type_of_data: str, connection: MetadataConnection | None = None
) -> DataFrame:
    """Load the scope from the metadata database if ``connection`` is given, otherwise from the lake's tables."""
    if connection is not None:
        return read_scope(lake.spark, connection, type_of_data)
    return materialize(resolve_scope(lake.metadata, type_of_data))


def run_launch(
    lake: Lake,
    site: MigrationStore,
    launch: Launch,
    *,
    connection: MetadataConnection | None = None,
    waves: int = 1,
    refresh: bool = False,
) -> DataFrame:
    """Run a full migration or a re-run of failures, and return the audit rows written for the launch.

    Only files missing from a table's copy are transferred. A ``refresh`` targets a container already in the lake's
    listing: tables fail if their host lacks that container, and existing copies are adopted before being updated.

    With multiple ``waves``, tables are copied in that many jobs and progress is saved after each, so
    ``resume_launch`` repeats at most one wave. Each wave rescans the source rows.
    """
    launch.check()
    scope = load_scope(lake, launch.type_of_data, connection)
    worklist = (
        _get_failed_tables(lake, site, launch, scope)
        if launch.is_rerun
        else _get_tables_in_scope(lake, launch, scope)
    )
    outcomes = materialize(
        launch.own_rows(
            _migrate(lake, site, launch, materialize(worklist), waves, refresh)
        )
    )
    launch.record(outcomes, site.audits)
    return launch.own_rows(site.audits.read(databases_of=outcomes))


def resume_launch(
    lake: Lake,
    site: MigrationStore,
    launch: Launch,
    reported: DataFrame | None = None,
    *,
    connection: MetadataConnection | None = None,
    waves: int = 1,
    refresh: bool = False,
) -> DataFrame:
    """Resume the full run for ``launch.run_date``, and return the audit rows written for its tables.

    A table is skipped if it is marked as cloned in the saved progress, or under the same run date in ``reported``
    (audit rows from external launches). Tables skipped because of ``reported`` get the outcome 'done_before'.
    """
    launch.check()
    if launch.is_rerun:
        raise ValueError(
            "Only a full run is resumed; a stopped re-run is finished by launching it again"
        )
    tables = materialize(
        _get_tables_in_scope(
            lake, launch, load_scope(lake, launch.type_of_data, connection)
        )
    )
    progress = site.progress(launch)
    pending = tables
    if reported is not None:
        already_cloned = (
            reported.filter(succeeded() & (col("run_date") == launch.run_date))
            .groupBy("full_name")
            .agg(
                lit("done_before").alias("outcome"),
                *(latest_value(name).alias(name) for name in REPORT_COLUMNS),
            )
        )
        pending = pending.join(already_cloned, "full_name", "left_anti")
    if progress.count_batches():
        pending = pending.join(
            _get_latest_outcomes(progress).filter(succeeded()), "full_name", "left_anti"
        )

    results = _migrate(lake, site, launch, pending, waves, refresh).drop(
        "db_name", "db_location"
    )
    if reported is not None:
        results = results.join(already_cloned, "full_name", "left_anti").unionByName(
            already_cloned, allowMissingColumns=True
        )
    outcomes = materialize(launch.stamp(tables.join(results, "full_name")))
    launch.record(outcomes, site.audits)
    return launch.own_rows(site.audits.read())


def build_launch_cutover(
    lake: Lake,
    launch: Launch,
    audit_df: DataFrame,
    copies: CopyStore = CopyStore(),
    *,
    connection: MetadataConnection | None = None,
) -> DataFrame:
    """Build cutover statements for a launch's rows in the audits or outcome feed, and for its empty databases.

    Each table is repointed to its folder in the ``copies`` store.
    """
    launch_rows = launch.own_rows(audit_df).withColumn(
        "target_location", copies.folder_of("target_location")
    )
    db_names = launch_rows.select("db_name").union(lake.databases.select("db_name"))
    scope = load_scope(lake, launch.type_of_data, connection)
    candidates = LookupTable(
        match_candidates(db_names, scope, launch.suffix_set).select("db_name")
    )
    empty_dbs = find_databases_without_tables(
        candidates.join(lake.databases, ["db_name"]), lake.tables
    )
    return cutover_statements(
        candidates.join(launch_rows, ["db_name"]),
        empty_dbs,
        in_container(launch.target_container),
    )


def _get_tables_in_scope(lake: Lake, launch: Launch, scope: DataFrame) -> DataFrame:
    databases = filter_databases_in_scope(lake.databases, scope, launch.suffix_set)
    return get_eligible_tables(databases, lake.tables).select(
        "full_name", "db_name", "db_location", *DETAIL_COLUMNS
    )


def _get_failed_tables(
    lake: Lake, site: MigrationStore, launch: Launch, scope: DataFrame
) -> DataFrame:
    """Return the run date's in-scope tables from the failure audit, with their current catalog metadata."""
    failures = materialize(site.audits.failures(launch.run_date).drop("error_reason"))
    candidates = match_candidates(
        failures, scope, launch.suffix_set, ignore_case=True
    ).select("db_name")
    in_scope = salted_join(failures, candidates, ["db_name"], "left_semi")
    return get_distinct_tables(in_scope).join(
        lake.tables.select("full_name", *DETAIL_COLUMNS), "full_name", "left"
    )


def _migrate(
    lake: Lake,
    site: MigrationStore,
    launch: Launch,
    worklist: DataFrame,
    waves: int,
    refresh: bool,
) -> DataFrame:
    """Copy the tables in ``worklist``, save progress, and return the latest outcome per table for the run date."""
    progress = site.progress(launch)
    tables = materialize(
        check_tables(
            worklist,
            lake.log,
            launch.target_container,
            lake.listing if refresh else None,
        )
    )
    if refresh:
        adopt_copies(tables, lake.rows, lake.listing, site.copies)
    for wave in range(waves):
        wave_tables = (
            tables.filter(pmod(xxhash64("table_location"), waves) == wave)
            if waves > 1
            else tables
        )
        outcomes = launch.stamp(
            copy_fleet(wave_tables, lake.rows, lake.listing, site.copies)
        )
        if refresh:
            outcomes = outcomes.replace(["copied", "repaired"], "refreshed", "outcome")
        progress.append(
            outcomes.withColumn("step", lit(progress.count_batches())), uuid.uuid4().hex
        )
    return _get_latest_outcomes(progress)


def _get_latest_outcomes(progress: BatchTable) -> DataFrame:
    return latest_per_key(["full_name"], "run_time", "step")(progress.read())
