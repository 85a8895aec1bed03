"""Audit, failure analysis and progress jobs built on launch outcomes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.operators import audits, failures, launches, progress
from lakeferry.operators.scope import resolve_scope
from lakeferry.queries import terms
from lakeferry.queries.defaults import (
    START_OF_APRIL,
    SUFFIX_SET,
    TYPE_OF_DATA,
    resolve_output_folder,
)
from lakeferry.sources.feeds import split_by_time
from lakeferry.sources.lake import Lake

LATE_PERIOD = (START_OF_APRIL, datetime(2025, 4, 15, tzinfo=UTC))


def audit_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the outcomes of all launches into typed success and failure audit tables and return both."""
    audit_store = audits.AuditStore(
        spark, resolve_output_folder(spark, output, "audit-history")
    )
    audit_store.keep(audits.build_audit_rows(Lake(spark, data_dir).outcomes))
    return audit_store.read().select(
        "attempt_id",
        col("status").alias("audit"),
        "db_name",
        "db_location",
        "full_name",
        "source_location",
        "target_location",
        "copy_statement",
        "source_count",
        "target_count",
        "error_reason",
        "run_time",
        "run_date",
    )


AUDIT_HISTORY_SQL = f"""
SELECT DISTINCT attempt_id, status AS audit, db_name, nullif(db_location, '') AS db_location, full_name,
    nullif(source_location, '') AS source_location, nullif(target_location, '') AS target_location,
    {terms.copy_statement("nullif(source_location, '')", "nullif(target_location, '')")} AS copy_statement,
    {terms.number("source_count")} AS source_count, {terms.number("target_count")} AS target_count,
    CASE WHEN status = 'uncloned' THEN error_reason END AS error_reason, run_time, run_date
FROM copy_outcomes WHERE status IN ('cloned', 'uncloned')
"""


def audit_replace_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the audit tables: full runs overwrite a database's rows, and reruns append successes."""
    lake = Lake(spark, data_dir)
    audit_store = audits.AuditStore(
        spark, resolve_output_folder(spark, output, "audits")
    )
    audits.rebuild_audits(audit_store, lake.outcomes, lake.launches)
    return audit_store.read().select(
        "attempt_id",
        col("status").alias("audit"),
        "db_name",
        "full_name",
        "run_time",
        "run_date",
    )


AUDIT_REPLACE_APPEND_SQL = """
SELECT DISTINCT attempt_id, status AS audit, db_name, full_name, run_time, run_date
FROM copy_outcomes kept
WHERE status IN ('cloned', 'uncloned') AND NOT EXISTS (
    FROM copy_outcomes later LEFT JOIN job_runs USING (run_time)
    WHERE later.db_name = kept.db_name AND later.status = kept.status AND later.run_time > kept.run_time
        AND (later.status = 'uncloned' OR lower(tables_to_clone) IS DISTINCT FROM 'uncloned'))
"""


def rerun_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables a rerun would select from the failure audit per run date, flagging those already fixed."""
    return audits.build_rerun_worklist(Lake(spark, data_dir).outcomes)


RERUN_WORKLIST_SQL = f"""
WITH {terms.FAILURE_AUDIT_CTE},
judged AS (
    SELECT *, EXISTS (
        FROM copy_outcomes s WHERE s.status = 'cloned' AND s.full_name = f.full_name
            AND (s.run_time > f.run_time OR s.run_time = f.run_time AND s.attempt_id > f.attempt_id)) AS is_fixed
    FROM failure_audit f
)
SELECT run_date, lower(db_name) AS db_name, full_name, count(*) AS times_listed,
    max(run_time) AS failed_run_time, bool_and(is_fixed) AS already_fixed
FROM judged GROUP BY run_date, lower(db_name), full_name
"""


def failure_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recorded failure to a repair rule, its remedy and the object to repair."""
    return failures.classify_failures(Lake(spark, data_dir).outcomes)


FAILURE_CLASSIFY_SQL = """
SELECT DISTINCT attempt_id, full_name,
    CASE WHEN contains(error_reason,
            'Tried to clone a version of the table where files have been deleted manually or by VACUUM') THEN 1
        WHEN contains(error_reason, 'Changing column mapping mode from') THEN 2
        WHEN contains(error_reason, 'java.util.concurrent.ExecutionException: java.io.FileNotFoundException') THEN 3
        WHEN contains(error_reason,
            'A concurrent transaction has written new data since the current transaction read the table ') THEN 4
        ELSE 0 END AS rule,
    CASE rule WHEN 0 THEN 'none' WHEN 1 THEN 'repair_source' ELSE 'clear_target' END AS remedy,
    CASE WHEN rule = 1 THEN full_name WHEN rule > 1 THEN nullif(target_location, '') END AS remedy_object
FROM copy_outcomes WHERE status = 'uncloned'
"""


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and affected tables per error message, with names, paths and numbers masked."""
    return failures.summarize_failure_signatures(Lake(spark, data_dir).outcomes)


SIGNED_ATTEMPTS = rf"""{terms.ATTEMPTS_CTE},
worded AS (
    SELECT *, regexp_extract_all(split_part(coalesce(error_reason, ''), chr(10), 1), '[^ \t\r]+') AS words,
        [if(regexp_matches(word, '[0-9/_]'), '*', word) FOR word IN words] AS masked
    FROM attempts
),
signed AS (SELECT *, coalesce(array_to_string(masked, ' '), '') AS signature FROM worded)"""

FAILURE_SIGNATURES_SQL = f"""
WITH {SIGNED_ATTEMPTS}
SELECT signature, count(*) AS failures, count(DISTINCT full_name) AS tables, min(run_time) AS first_seen,
    max(run_time) AS last_seen, min(attempt_id) AS example_attempt
FROM signed WHERE status = 'uncloned' GROUP BY signature
"""


def failure_retry_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-attempt recovery rate per failure signature to separate transient from persistent errors."""
    return failures.compute_retry_stats(Lake(spark, data_dir).outcomes)


FAILURE_RETRY_ODDS_SQL = f"""
WITH {SIGNED_ATTEMPTS},
followed AS (
    SELECT *, lead(status) OVER (PARTITION BY full_name ORDER BY run_time, attempt_id) AS next_status FROM signed
)
SELECT signature, count(*) AS failures, count(next_status) AS retried,
    count(*) FILTER (next_status = 'cloned') AS recovered, recovered / nullif(retried, 0) AS recovery_rate
FROM followed WHERE status = 'uncloned' GROUP BY signature
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's streaks of consecutive failures and their recovery times."""
    return failures.find_failure_streaks(Lake(spark, data_dir).outcomes)


FAILURE_STREAKS_SQL = f"""
WITH {terms.ATTEMPTS_CTE},
numbered AS (
    SELECT *, lead(run_time) OVER history AS next_time, row_number() OVER history AS place,
        place - row_number() OVER (PARTITION BY full_name, status ORDER BY run_time, attempt_id) AS streak
    FROM attempts WINDOW history AS (PARTITION BY full_name ORDER BY run_time, attempt_id)
)
SELECT first(attempt_id ORDER BY place) AS first_attempt_id, full_name, count(*) AS failures,
    min(run_time) AS first_failed, max(run_time) AS last_failed, last(next_time ORDER BY place) AS recovered_at
FROM numbered WHERE status = 'uncloned' GROUP BY full_name, streak
"""


def table_status_upsert(
    spark: SparkSession,
    data_dir: str,
    late_period: tuple[datetime, datetime] = LATE_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Upsert three batches of outcomes into one status row per table, merging the ``late_period`` batch last."""
    status_store = progress.TableStatusStore(
        spark, resolve_output_folder(spark, output, "status-board")
    )
    early, late, recent = split_by_time(
        Lake(spark, data_dir).outcomes, "run_time", late_period
    ).values()
    for batch in (early, recent, late):
        status_store.merge(batch)
    return status_store.read()


TABLE_STATUS_UPSERT_SQL = f"""
WITH {terms.ATTEMPTS_CTE}, {terms.LAST_COPIES_CTE},
statuses AS (
    SELECT full_name, last(status ORDER BY run_time, attempt_id) AS status,
        last(attempt_id ORDER BY run_time, attempt_id) AS last_attempt_id,
        count(*) AS attempts, count(*) FILTER (status = 'uncloned') AS failures
    FROM attempts GROUP BY full_name
)
SELECT statuses.*, run_time AS copied_run_time, target_location FROM statuses LEFT JOIN last_copies USING (full_name)
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures, files and elapsed time per launch and database, with totals per launch."""
    return launches.compute_launch_totals(Lake(spark, data_dir).outcomes)


RUN_SUMMARY_SQL = f"""
WITH {terms.ATTEMPTS_CTE}
SELECT if(grouping(db_name) = 1, 'run', 'database') AS level, run_time, coalesce(db_name, '') AS db_name,
    count(*) FILTER (status = 'cloned') AS cloned, count(*) FILTER (status = 'uncloned') AS uncloned,
    count(*) FILTER (status = 'cloned' AND target_location = '') AS not_copied,
    coalesce(sum(files_copied), 0)::BIGINT AS files_copied,
    epoch_us(max(finished_at)) - epoch_us(min(started_at)) AS elapsed_micros
FROM attempts GROUP BY GROUPING SETS ((run_time, attempts.db_name), (run_time))
"""


def progress_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily migration progress: cumulative tables copied and tables still failing at the end of each day."""
    return progress.compute_daily_progress(Lake(spark, data_dir).outcomes)


PROGRESS_BY_DAY_SQL = f"""
WITH dated AS (SELECT DISTINCT *, make_timestamp(epoch_us(run_time))::DATE AS tried_on FROM copy_outcomes),
calendar AS (SELECT unnest(generate_series(min(tried_on), max(tried_on), INTERVAL 1 DAY))::DATE AS run_day FROM dated),
states AS (
    SELECT run_day, count(*) FILTER (tried_on = run_day) AS attempts,
        min(tried_on) FILTER ({terms.IS_SUCCESSFUL_COPY}) AS copied_on, last(status ORDER BY run_time, attempt_id) AS status
    FROM calendar JOIN dated ON tried_on <= run_day GROUP BY run_day, full_name
)
SELECT run_day, sum(attempts)::BIGINT AS attempts, count(*) FILTER (copied_on = run_day) AS newly_copied,
    count(copied_on) AS copied_so_far, count(*) FILTER (status = 'uncloned') AS failing
FROM states GROUP BY run_day
"""


def progress_by_group(
    spark: SparkSession,
    data_dir: str,
    type_of_data: str = TYPE_OF_DATA,
    suffix_set: str = SUFFIX_SET,
) -> DataFrame:
    """Count each business group's tables that were copied, attempted without success, or never attempted."""
    lake = Lake(spark, data_dir)
    scope = resolve_scope(lake.metadata, type_of_data)
    return progress.compute_group_progress(
        scope, suffix_set, lake.databases, lake.tables, lake.outcomes
    )


PROGRESS_BY_GROUP_SQL = f"""
WITH {terms.CANDIDATES_CTE}, {terms.ELIGIBLE_CTE},
owned AS (
    SELECT DISTINCT business_group_id, db_name
    FROM scope JOIN spellings USING (type_of_data, sector_name, container_name) JOIN catalog_databases USING (db_name)
    WHERE suffix_set = 'prod'
),
reached AS (SELECT full_name, bool_or({terms.IS_SUCCESSFUL_COPY}) AS is_copied FROM copy_outcomes GROUP BY ALL)
SELECT business_group_id, count(DISTINCT db_name) AS databases, count(full_name) AS tables,
    count(*) FILTER (is_copied) AS copied, count(*) FILTER (NOT is_copied) AS tried,
    count(full_name) FILTER (is_copied IS NULL) AS untouched
FROM (SELECT DISTINCT business_group_id FROM scope)
LEFT JOIN owned USING (business_group_id) LEFT JOIN eligible USING (db_name) LEFT JOIN reached USING (full_name)
GROUP BY business_group_id
"""
