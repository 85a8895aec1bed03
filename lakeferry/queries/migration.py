"""Jobs that launch the migration and report on launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from lakeferry.functions.naming import UNCLONED
from lakeferry.operators.attempts import succeeded
from lakeferry.operators.audits import build_audit_rows, get_current_failures
from lakeferry.operators.launches import build_launch_report
from lakeferry.operators.scope import resolve_scope
from lakeferry.operators.skew import salted_join
from lakeferry.plans.launch import Launch
from lakeferry.plans.migration import MigrationStore, resume_launch, run_launch
from lakeferry.queries import defaults, terms
from lakeferry.sources.lake import Lake
from lakeferry.sources.versioned import VersionedTable
from lakeferry.workspace import materialize

LAUNCH_COLUMNS = (
    "full_name",
    "outcome",
    "status",
    "target_location",
    "source_count",
    "target_count",
)
REFRESH_COLUMNS = (
    "full_name",
    "outcome",
    "target_location",
    "files_kept",
    "files_copied",
    "files_removed",
    "source_count",
    "target_count",
    "amount_sum",
    "seconds",
)
REPORT_COLUMNS = (
    "attempt_id",
    "run_time",
    "run_date",
    "db_name",
    "full_name",
    "status",
    "target_location",
    "source_count",
    "target_count",
    "error_reason",
)


def _migrated_ctes(container: str) -> str:
    """Build the CTEs ending in ``migrated``, which holds the outcome of each table in ``worklist``."""
    return f"""
contents AS (
    SELECT table_location, count(*) AS all_rows, count(object_path) AS readable_rows
    FROM lake_rows LEFT JOIN storage_listing ON object_path = table_location || '/' || file_path GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE WHEN table_format IS NULL OR table_location IS NULL THEN 'detail_error'
            WHEN NOT {terms.IS_LAKE_FORMAT} THEN 'other_format'
            WHEN NOT {terms.is_mappable_sql("table_location")} THEN 'bad_location'
            WHEN table_location NOT IN (SELECT table_location FROM file_log) THEN 'no_mapping'
            WHEN readable_rows < all_rows THEN 'repaired'
            ELSE 'copied' END AS outcome
    FROM worklist LEFT JOIN contents USING (table_location)
),
migrated AS (
    SELECT full_name, outcome, if(is_copied OR outcome = 'other_format', 'cloned', 'uncloned') AS status,
        CASE WHEN is_copied THEN {terms.target_location_sql("table_location", f"'{container}'")} END AS target_location,
        CASE WHEN is_copied THEN coalesce(all_rows, 0) END AS source_count,
        CASE WHEN is_copied THEN coalesce(readable_rows, 0) END AS target_count
    FROM (SELECT *, outcome IN ('copied', 'repaired') AS is_copied FROM judged)
)"""


TABLES_IN_SCOPE = f"""{terms.CANDIDATES_CTE}, {terms.ELIGIBLE_CTE},
worklist AS (SELECT * FROM eligible JOIN catalog_databases USING (db_name) JOIN candidates USING (db_name))"""


def migration_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy every table in scope to the target container, count both sides, and audit each outcome."""
    launch = Launch(
        defaults.SCHEMA,
        "all",
        defaults.LAST_RUN_DATE,
        defaults.NEW_CONTAINER,
        defaults.TYPE_OF_DATA,
    )
    store = MigrationStore(spark, defaults.resolve_output_folder(spark, output, "site"))
    return run_launch(Lake(spark, data_dir), store, launch).select(*LAUNCH_COLUMNS)


MIGRATION_FULL_RUN_SQL = (
    f"WITH {TABLES_IN_SCOPE}, {_migrated_ctes('unified')} SELECT * FROM migrated"
)


def migration_rerun_failed(
    spark: SparkSession,
    data_dir: str,
    run_date: str = defaults.LAST_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Retry only the tables in the failure audit for ``run_date`` and update both audit tables.

    If the store has no failure audit, it is first backfilled from the outcomes of earlier launches.
    """
    lake = Lake(spark, data_dir)
    store = MigrationStore(spark, defaults.resolve_output_folder(spark, output, "site"))
    if not store.audits.tables[UNCLONED].exists():
        store.audits.replace_databases(
            UNCLONED, build_audit_rows(get_current_failures(lake.outcomes))
        )
    launch = Launch(
        defaults.SCHEMA,
        UNCLONED,
        run_date,
        defaults.NEW_CONTAINER,
        defaults.TYPE_OF_DATA,
    )
    return run_launch(lake, store, launch).select(*LAUNCH_COLUMNS)


MIGRATION_RERUN_FAILED_SQL = f"""
WITH {terms.CANDIDATES_CTE}, {terms.FAILURE_AUDIT_CTE},
listed AS (
    SELECT DISTINCT full_name FROM failure_audit
    WHERE run_date = '2025-04-21' AND lower(db_name) IN (SELECT lower(db_name) FROM candidates)
),
worklist AS (SELECT * FROM listed LEFT JOIN catalog_tables USING (full_name)),
{_migrated_ctes("unified")}
SELECT * FROM migrated
"""


def migration_resume(
    spark: SparkSession,
    data_dir: str,
    run_date: str = defaults.STOPPED_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Resume an interrupted launch, keeping completed copies and migrating only the remaining tables."""
    lake = Lake(spark, data_dir)
    store = MigrationStore(spark, defaults.resolve_output_folder(spark, output, "site"))
    launch = Launch(
        defaults.SCHEMA,
        "all",
        run_date,
        defaults.FILLED_CONTAINER,
        defaults.TYPE_OF_DATA,
    )
    return resume_launch(
        lake, store, launch, reported=build_audit_rows(lake.outcomes)
    ).select(*LAUNCH_COLUMNS)


MIGRATION_RESUME_SQL = f"""
WITH {TABLES_IN_SCOPE}, {_migrated_ctes("central-lake")},
finished AS (
    SELECT full_name, 'done_before' AS outcome, status, nullif(target_location, '') AS target_location,
        {terms.number("source_count")} AS source_count, {terms.number("target_count")} AS target_count
    FROM copy_outcomes
    WHERE status = 'cloned' AND run_date = '2025-04-14' AND full_name IN (SELECT full_name FROM worklist)
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY run_time DESC, attempt_id DESC) = 1
)
SELECT * FROM finished UNION ALL SELECT * FROM migrated ANTI JOIN finished USING (full_name)
"""


def migration_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh existing copies by syncing only changed files, and report files, rows and duration per table."""
    lake = Lake(spark, data_dir)
    store = MigrationStore(spark, defaults.resolve_output_folder(spark, output, "site"))
    launch = Launch(
        defaults.SCHEMA,
        "all",
        defaults.LAST_RUN_DATE,
        defaults.FILLED_CONTAINER,
        defaults.TYPE_OF_DATA,
    )
    report = run_launch(lake, store, launch, refresh=True)
    target_rows = store.copies.read_all(
        report.select("target_location").distinct(), lake.rows.select("amount").schema
    )
    amount_sums = target_rows.groupBy("target_location").agg(
        F.sum("amount").alias("amount_sum")
    )
    return salted_join(
        report, materialize(amount_sums), ["target_location"], "left"
    ).select(*REFRESH_COLUMNS)


# SQL equivalent of ``migration_refresh``, without the ``seconds`` column.
REFRESHED_FILES_SQL = f"""
WITH {TABLES_IN_SCOPE}, {_migrated_ctes("central-lake")},
files AS (
    SELECT table_location, file_path, size_bytes, count(*) AS file_rows, sum(amount) AS amount
    FROM lake_rows JOIN storage_listing ON object_path = table_location || '/' || file_path GROUP BY ALL
),
refreshed AS (
    SELECT full_name, table_location AS source_location, target_location, source_count
    FROM migrated JOIN worklist USING (full_name)
    WHERE regexp_extract(target_location, '^abfss://[^/]*/') IN (
        SELECT regexp_extract(object_path, '^abfss://[^/]*/') FROM storage_listing)
),
compared AS (
    SELECT full_name, count(*) FILTER (source.size_bytes = earlier.size_bytes) AS kept,
        count(source.size_bytes) - kept AS copied, count(*) FILTER (source.size_bytes IS NULL) AS removed,
        sum(if(source.size_bytes = earlier.size_bytes, earlier.file_rows, source.file_rows)) AS rows_after,
        sum(if(source.size_bytes = earlier.size_bytes, earlier.amount, source.amount)) AS amount_after
    FROM (FROM refreshed JOIN files ON table_location = source_location) source
    FULL JOIN (FROM refreshed JOIN files ON table_location = target_location) earlier USING (full_name, file_path)
    GROUP BY full_name
)
SELECT full_name, 'refreshed' AS outcome, target_location, coalesce(kept, 0) AS files_kept,
    coalesce(copied, 0) AS files_copied, coalesce(removed, 0) AS files_removed, source_count,
    coalesce(rows_after, 0)::BIGINT AS target_count, amount_after::DECIMAL(28, 4) AS amount_sum
FROM refreshed LEFT JOIN compared USING (full_name)
UNION ALL BY NAME
SELECT full_name, if(target_location IS NULL, outcome, 'no_container') AS outcome
FROM migrated ANTI JOIN refreshed USING (full_name)
"""


def migration_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each launch's in-scope outcomes to success and failure report partitions and return both."""
    lake = Lake(spark, data_dir)
    audit_rows = build_audit_rows(
        build_launch_report(lake.launches, lake.outcomes, resolve_scope(lake.metadata))
    )
    report_col = when(succeeded(), "successes").otherwise("failures").alias("report")
    report_table = VersionedTable(
        spark, defaults.resolve_output_folder(spark, output, "launch-reports")
    )
    report_table.replace(
        audit_rows.select(*REPORT_COLUMNS, report_col), partition_by=["report"]
    )
    return report_table.read().drop("report")


MIGRATION_RUN_REPORT_SQL = f"""
WITH {terms.CANDIDATES_CTE}
SELECT DISTINCT attempt_id, run_time, run_date, db_name, full_name, status,
    nullif(target_location, '') AS target_location,
    {terms.number("source_count")} AS source_count, {terms.number("target_count")} AS target_count, error_reason
FROM copy_outcomes JOIN job_runs USING (run_time, run_date) JOIN spellings USING (type_of_data, db_name)
WHERE suffix_set = if(schema_name = 'frmwrkfdn', 'dev', 'prod')
"""
