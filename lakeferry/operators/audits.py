"""Success and failure audit tables, each with a fixed schema and partitioned by database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    lower,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from lakeferry.functions.naming import CLONED, UNCLONED, is_rerun_mode
from lakeferry.functions.statements import copy_statement
from lakeferry.functions.values import micros_between, null_if_empty, parse_count
from lakeferry.operators.attempts import attempt_order, failed, latest_value, succeeded
from lakeferry.operators.skew import with_group_aggregates
from lakeferry.operators.upserts import PartitionedTable
from lakeferry.sources.literals import no_rows
from lakeferry.sources.versioned import VersionedTable
from lakeferry.workspace import materialize

SUCCESS_SCHEMA = """
    attempt_id bigint, db_name string, db_location string, full_name string, outcome string,
    source_location string, target_location string, copy_statement string, source_count bigint,
    target_count bigint, files_kept bigint, files_copied bigint, files_removed bigint, seconds double,
    run_time timestamp, run_date string"""
AUDIT_SCHEMAS = {
    CLONED: SUCCESS_SCHEMA,
    UNCLONED: f"{SUCCESS_SCHEMA}, error_reason string",
}


def build_audit_rows(outcomes: DataFrame) -> DataFrame:
    """Convert the raw outcome feed to one typed row per attempt, with numeric counts and null for unknown locations."""
    typed_columns = {
        name: null_if_empty(name)
        for name in ("db_location", "source_location", "target_location")
    }
    typed_columns |= {
        name: parse_count(name) for name in ("source_count", "target_count")
    }
    return (
        outcomes.withColumns(
            typed_columns
            | {"seconds": micros_between("started_at", "finished_at") / 1e6}
        )
        .drop("started_at", "finished_at")
        .distinct()
        .withColumn("outcome", lit(None).cast("string"))
    )


class AuditStore:
    """Stores both audit tables in one folder. Input rows need ``status`` and the failure audit's columns.

    Each update commits atomically and is retried on a write conflict. ``homes`` stores the pre-cutover
    database locations recorded by a launch against a live catalog.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables = {
            status: PartitionedTable(spark, f"{folder}/{status}", "db_name")
            for status in AUDIT_SCHEMAS
        }
        self.quarantine = PartitionedTable(spark, f"{folder}/quarantine", "db_name")
        self.homes = VersionedTable(spark, f"{folder}/homes")

    def read_audit(
        self, status: str, databases_of: DataFrame | None = None
    ) -> DataFrame:
        """Read one audit table, optionally pruned to the databases in ``databases_of``. Empty if never written."""
        table = self.tables[status]
        return (
            table.read(databases_of)
            if table.exists()
            else no_rows(self.spark, AUDIT_SCHEMAS[status])
        )

    def read(self, databases_of: DataFrame | None = None) -> DataFrame:
        """Return the union of both audit tables, with a ``status`` column to distinguish them."""
        successes, failures = (
            self.read_audit(status, databases_of).withColumn("status", lit(status))
            for status in self.tables
        )
        return successes.unionByName(failures, allowMissingColumns=True)

    def keep(self, audit_rows: DataFrame) -> None:
        """Insert new attempts without overwriting existing rows. Rows with an unknown status are quarantined."""
        audit_rows = materialize(audit_rows)
        for status, table in self.tables.items():
            table.update(_entries(audit_rows, status), _append_new_attempts)
        self.quarantine.update(
            audit_rows.filter(~col("status").isin(*self.tables)), _append_new_attempts
        )

    def record_run(self, audit_rows: DataFrame, is_rerun: bool) -> None:
        """Write one run to both audit tables, updating only the partitions for which it has rows of that status.

        Failures overwrite their database's partition, as do the successes of a full run. The successes of a
        re-run are appended without duplicates. Successes are written first so that the re-run worklist is
        still complete if the job stops between the two writes.
        """
        self.tables[CLONED].update(
            _entries(audit_rows, CLONED), _append_new_attempts if is_rerun else None
        )
        self.replace_databases(UNCLONED, audit_rows)

    def replace_databases(self, status: str, audit_rows: DataFrame) -> None:
        """Overwrite the database partitions of one audit table for which ``audit_rows`` has rows with ``status``."""
        self.tables[status].update(_entries(audit_rows, status))

    def failures(self, run_date: str) -> DataFrame:
        """Return the failure audit rows for ``run_date``."""
        return self.read_audit(UNCLONED).filter(col("run_date") == run_date)


def get_distinct_tables(entries: DataFrame) -> DataFrame:
    """Return one row per table in ``entries``, with the database of its latest attempt."""
    return entries.groupBy("full_name").agg(
        *(latest_value(name).alias(name) for name in ("db_name", "db_location"))
    )


def _entries(audit_rows: DataFrame, status: str) -> DataFrame:
    entries = audit_rows.filter(col("status") == status)
    entries = entries.withColumn(
        "copy_statement", copy_statement("source_location", "target_location")
    )
    return entries.to(StructType.fromDDL(AUDIT_SCHEMAS[status]))


def _append_new_attempts(held: DataFrame, entries: DataFrame) -> DataFrame:
    return held.unionByName(
        entries.join(held.select("attempt_id"), "attempt_id", "left_anti")
    )


def get_retained_attempts(attempts: DataFrame, replaces: Column) -> DataFrame:
    """Return the rows left in the audit tables after all runs, without replaying each run.

    ``replaces`` identifies rows that overwrite their database's partition instead of appending to it. A row
    is retained if no later run has such a row for the same database and status.
    """
    last_reset = F.max(when(replaces, col("run_time"))).alias("last_reset")
    return (
        with_group_aggregates(attempts, ["db_name", "status"], last_reset)
        .filter(isnull("last_reset") | (col("run_time") >= col("last_reset")))
        .select(*attempts.columns)
    )


def get_current_failures(outcomes: DataFrame) -> DataFrame:
    """Return the contents of the failure audit: each database's failures from the latest run that had any."""
    return get_retained_attempts(outcomes.filter(failed()), replaces=lit(True))


def rebuild_audits(
    audits: AuditStore, outcomes: DataFrame, launches: DataFrame, recent_runs: int = 2
) -> None:
    """Backfill empty audit tables from the outcome feed, as if every run had been applied chronologically.

    The latest ``recent_runs`` runs are replayed individually, so each leaves a table version for time travel.
    All earlier runs are combined into a single write.
    """
    reruns = launches.filter(is_rerun_mode("tables_to_clone")).select(
        "run_time", lit(True).alias("is_rerun")
    )
    audit_rows = materialize(
        build_audit_rows(outcomes)
        .join(reruns, "run_time", "left")
        .fillna({"is_rerun": False})
    )
    run_micros = unix_micros("run_time")
    replay_runs = (
        audit_rows.select(run_micros.alias("run"), "is_rerun")
        .distinct()
        .orderBy(desc("run"))
        .limit(recent_runs)
        .collect()
    )

    earlier_rows = (
        audit_rows.filter(run_micros < replay_runs[-1].run)
        if replay_runs
        else audit_rows
    )
    retained_rows = materialize(
        get_retained_attempts(earlier_rows, replaces=failed() | ~col("is_rerun"))
    )
    audits.record_run(retained_rows, is_rerun=False)
    for micros, is_rerun in reversed(replay_runs):
        audits.record_run(audit_rows.filter(run_micros == micros), is_rerun)


def build_rerun_worklist(outcomes: DataFrame) -> DataFrame:
    """List the tables that a re-run of each run date would retry, flagging those that have since succeeded."""
    attempts = outcomes.select(
        "attempt_id", "run_time", "run_date", "db_name", "full_name", "status"
    )
    failed_tables = (
        get_current_failures(attempts)
        .distinct()
        .groupBy("run_date", lower("db_name").alias("db_name"), "full_name")
        .agg(
            count("*").alias("times_listed"),
            F.max(attempt_order()).alias("last_failure"),
        )
    )
    successes = (
        attempts.filter(succeeded())
        .groupBy("full_name")
        .agg(F.max(attempt_order()).alias("last_success"))
    )
    return failed_tables.join(successes, "full_name", "left").select(
        "run_date",
        "db_name",
        "full_name",
        "times_listed",
        col("last_failure.run_time").alias("failed_run_time"),
        coalesce(col("last_success") > col("last_failure"), lit(False)).alias(
            "already_fixed"
        ),
    )
