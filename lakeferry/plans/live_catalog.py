"""Concurrent, file-level migration of tables in the session catalog, regardless of schema."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from lakeferry.functions.locations import (
    Placement,
    container_root,
    in_container_idempotent,
)
from lakeferry.functions.naming import CLONED, LAKE_FORMAT, UNCLONED, is_eligible
from lakeferry.operators.attempts import latest_value, made_copy
from lakeferry.operators.audits import AuditStore, get_distinct_tables
from lakeferry.operators.catalog_copy import CatalogCopy
from lakeferry.operators.cutover import cutover_statements, rollback_statements
from lakeferry.operators.fleet_copy import FAILURES
from lakeferry.operators.inventory import find_databases_without_tables
from lakeferry.operators.skew import salted_join, with_group_aggregates
from lakeferry.operators.table_copy import OUTCOME_SCHEMA
from lakeferry.operators.upserts import replace_by_key
from lakeferry.plans.launch import Launch
from lakeferry.plans.switch import apply_cutover
from lakeferry.sources.catalog import describe_tables, list_tables
from lakeferry.sources.requests import WORKERS, fetch_for_each
from lakeferry.sources.storage import Storage
from lakeferry.sources.versioned import retry_on_conflict
from lakeferry.workspace import materialize

# A copy preserves the source files, so the catalog entry can be repointed to it. Counting rows in the lake
# format requires its connector in the session.
SUPPORTED_FORMATS = (LAKE_FORMAT, "parquet", "orc")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogPlan:
    """The migration plan for a launch.

    ``tables`` holds each table's format, location and either a ``target_folder`` or a skip reason in ``obstacle``.
    ``databases`` holds each database's location and ``target_folder``, or ``db_error`` if its lookup failed.
    ``is_empty`` flags databases with no eligible tables.
    """

    databases: DataFrame
    tables: DataFrame


@dataclass(frozen=True)
class CatalogMigration:
    """A launch's rows from both audit tables, failed database lookups, and cutover and rollback statements."""

    report: DataFrame
    absent_databases: DataFrame
    statements: DataFrame
    rollback: DataFrame

    def switch(self) -> DataFrame:
        return apply_cutover(self.statements, dry_run=False)

    def roll_back(self) -> DataFrame:
        return apply_cutover(self.rollback, "old_location", dry_run=False)


def plan_catalog(
    databases: DataFrame,
    launch: Launch,
    audits: AuditStore,
    placement: Placement | None = None,
    workers: int = WORKERS,
) -> CatalogPlan:
    """Look up the eligible tables of each ``db_name`` in the catalog, or its failed tables on a re-run. Read-only.

    ``placement`` determines the target folders; by default it maps locations to the launch's target container. Tables
    that share a location share a target. Tables already at their target, e.g. after a cutover, are 'done_before'.
    """
    launch.check()
    placement = placement or in_container_idempotent(launch.target_container)
    catalog_tables = list_tables(databases, workers)
    db_details = catalog_tables.select("db_name", "db_location", "db_error").distinct()
    empty_dbs = find_databases_without_tables(
        db_details.filter(isnull("db_error")), catalog_tables
    )
    db_details = db_details.join(
        empty_dbs.select("db_name", lit(True).alias("is_empty")), "db_name", "left"
    ).fillna(False)

    worklist = (
        _get_failed_tables(catalog_tables, launch, audits)
        if launch.is_rerun
        else catalog_tables.filter(is_eligible())
    )
    table_details = describe_tables(worklist, workers).withColumn(
        "shared", coalesce("table_location", "full_name")
    )
    first_target = F.min(placement("full_name", "table_location")).alias(
        "target_folder"
    )
    skip_reason = (
        when(isnotnull("detail_error"), "detail_error")
        .when(~col("table_format").isin(*SUPPORTED_FORMATS), "other_format")
        .when(isnull("target_folder"), "bad_location")
        .when(_is_at_target("table_location"), "done_before")
    )
    tables = (
        with_group_aggregates(table_details, ["shared"], first_target)
        .withColumn("obstacle", skip_reason)
        .drop("shared")
    )
    db_details = db_details.withColumn(
        "target_folder", placement("db_name", "db_location")
    )
    return CatalogPlan(materialize(db_details), materialize(tables))


def migrate_catalog(
    databases: DataFrame,
    launch: Launch,
    audits: AuditStore,
    placement: Placement | None = None,
    workers: int = WORKERS,
    container_folder: str | None = None,
) -> CatalogMigration:
    """Copy the tables from ``plan_catalog`` to their target folders and audit them, without modifying the catalog.

    The target container must exist on every host before anything is copied. If ``container_folder`` is given, it is
    checked instead. Only files changed since the last copy are transferred, so a new launch resumes an interrupted one.
    All databases share one worker pool, so workers do not sit idle waiting for a database's last table.
    """
    placement = placement or in_container_idempotent(launch.target_container)
    plan = plan_catalog(databases, launch, audits, placement, workers)
    failed_dbs = plan.databases.filter(isnotnull("db_error")).select(
        "db_name", "db_error"
    )
    for database in failed_dbs.toLocalIterator():
        logger.warning(
            "Database %s is left out: %s",
            database.db_name,
            database.db_error.partition("\n")[0],
        )

    tables_to_copy = plan.tables.filter(isnull("obstacle"))
    _check_containers(tables_to_copy, container_folder)
    outcomes = _copy_tables(tables_to_copy, workers).unionByName(
        _build_skipped_outcomes(plan.tables, audits), allowMissingColumns=True
    )
    source_dbs = _with_original_locations(plan.databases, audits)
    enriched_outcomes = salted_join(
        outcomes.drop("db_location"),
        source_dbs.select("db_name", "db_location"),
        ["db_name"],
        "left",
    )
    launch.record(materialize(launch.stamp(enriched_outcomes)), audits)

    report = launch.own_rows(audits.read())
    statements = cutover_statements(report, source_dbs.filter("is_empty"), placement)
    cutover_dbs = source_dbs.join(
        statements.select(col("object_name").alias("db_name")), "db_name", "left_semi"
    )
    return CatalogMigration(
        report, failed_dbs, statements, rollback_statements(report, cutover_dbs)
    )


def _get_failed_tables(
    catalog_tables: DataFrame, launch: Launch, audits: AuditStore
) -> DataFrame:
    """Return the run date's failed tables for the databases in ``catalog_tables``, matched case-insensitively."""
    db_columns = ("db_name", "db_location")
    databases = catalog_tables.groupBy(lower("db_name").alias("folded")).agg(
        *(F.max(name).alias(name) for name in db_columns)
    )
    failures = (
        audits.failures(launch.run_date)
        .withColumn("folded", lower("db_name"))
        .drop(*db_columns)
    )
    return get_distinct_tables(salted_join(failures, databases, ["folded"]))


def _is_at_target(location_column: str) -> Column:
    """Check whether a location matches ``target_folder``, with or without its URI scheme and authority.

    Catalog locations are fully qualified, but a target on the default file system may not be.
    """
    path = regexp_replace(location_column, r"\A[\w+.-]+:(//[^/]*)?", "")
    return col("target_folder").isin(col(location_column), path).eqNullSafe(True)


def _check_containers(tables: DataFrame, container_folder: str | None) -> None:
    roots = tables.select(
        coalesce(lit(container_folder), container_root("target_folder")).alias("root")
    )
    for (root,) in roots.dropna().distinct().toLocalIterator():
        if not Storage(tables.sparkSession, root).exists(root):
            raise FileNotFoundError(f"The target container {root} does not exist")


def _copy_tables(tables: DataFrame, workers: int) -> DataFrame:
    """Copy each location once, and return an outcome for each of its tables."""

    def copy_location(location: Row) -> Iterable[dict]:
        names = [table.full_name for table in location.tables]
        record = (
            CatalogCopy(tables.sparkSession, names, location.target_folder)
            .run_with_repair()
            .as_record()
        )
        logger.info("%s: %s", ", ".join(names), record["outcome"])
        return [
            table.asDict() | {"source_location": location.table_location} | record
            for table in location.tables
        ]

    tables_at_location = sort_array(collect_list(struct("full_name", "db_name"))).alias(
        "tables"
    )
    return fetch_for_each(
        tables.groupBy("table_location", "target_folder").agg(tables_at_location),
        copy_location,
        OUTCOME_SCHEMA,
        workers,
    )


def _build_skipped_outcomes(tables: DataFrame, audits: AuditStore) -> DataFrame:
    """Build outcomes for skipped tables. Tables already cut over keep the source and counts of their latest copy."""
    skip_reason = col("obstacle")
    preserved_columns = ("source_location", "source_count", "target_count")
    is_cut_over = skip_reason == "done_before"
    copies = audits.read().filter(made_copy()).groupBy("full_name", "target_location")
    latest_copies = copies.agg(
        latest_value(struct(*preserved_columns)).alias("copy")
    ).withColumnRenamed("target_location", "target_folder")
    previous_copy = when(is_cut_over, col("copy"))
    location_error = when(
        skip_reason == "bad_location",
        format_string(FAILURES["bad_location"], "full_name"),
    )
    return (
        tables.filter(skip_reason.isNotNull())
        .join(latest_copies, ["full_name", "target_folder"], "left")
        .select(
            "db_name",
            "full_name",
            skip_reason.alias("outcome"),
            when(skip_reason.isin(*FAILURES), UNCLONED)
            .otherwise(CLONED)
            .alias("status"),
            coalesce(previous_copy["source_location"], "table_location").alias(
                "source_location"
            ),
            when(is_cut_over, col("target_folder")).alias("target_location"),
            *(
                previous_copy[name].alias(name)
                for name in ("source_count", "target_count")
            ),
            *(
                when(is_cut_over, 0).alias(name)
                for name in ("files_copied", "files_removed", "seconds")
            ),
            coalesce("detail_error", location_error).alias("error_reason"),
        )
    )


def _with_original_locations(databases: DataFrame, audits: AuditStore) -> DataFrame:
    """Save the locations of databases not yet cut over, and return all databases with their saved original location."""
    pending_dbs = databases.filter(isnull("db_error") & ~_is_at_target("db_location"))
    original_locations = pending_dbs.select("db_name", col("db_location").alias("home"))

    def upsert_locations() -> None:
        base = audits.homes.current()
        merged = (
            replace_by_key("db_name")(audits.homes.read(base), original_locations)
            if base.exists
            else original_locations
        )
        audits.homes.publish(audits.homes.stage(merged), after=base)

    retry_on_conflict(upsert_locations)
    joined = databases.join(audits.homes.read(), "db_name", "left")
    return joined.withColumn("db_location", coalesce("home", "db_location")).drop(
        "home"
    )
