"""Source-to-target reconciliation jobs, ordered from cheapest to most precise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import patching, reconcile_content, reconcile_counts
from lakeferry.operators.attempts import get_latest_copies
from lakeferry.operators.copy_store import FolderStore
from lakeferry.queries import terms
from lakeferry.queries.defaults import resolve_output_folder
from lakeferry.sources.lake import Lake
from lakeferry.workspace import write_table

RECORD_KEY = "record_id"
PARTITION = "load_date"
SAMPLE_SIZE = 20
PROFILED_COLUMNS = (
    "record_id",
    "change_type",
    "event_time",
    "ingested_at",
    "load_date",
    "site_code",
    "amount",
    "raw_key",
    "payload",
)

# The distinct rows of each copied table, with their occurrence counts in the source and target.
CONTENTS = f"""{terms.LAST_COPIES_CTE},
sided AS (
    SELECT full_name, 'source' AS side, r.* FROM last_copies JOIN lake_rows r ON table_location = source_location
    UNION ALL
    SELECT full_name, 'target' AS side, r.* FROM last_copies JOIN lake_rows r ON table_location = target_location
),
contents AS (
    SELECT * EXCLUDE (side, table_location, file_path),
        count(*) FILTER (side = 'source') AS in_source, count(*) FILTER (side = 'target') AS in_target
    FROM sided GROUP BY ALL
)"""


def _get_last_copies(lake: Lake) -> DataFrame:
    return get_latest_copies(lake.outcomes, "source_location", "target_location")


def reconcile_recorded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source and target row counts recorded by migration runs."""
    return reconcile_counts.compare_recorded_counts(Lake(spark, data_dir).outcomes)


RECONCILE_RECORDED_COUNTS_SQL = f"""
WITH counted AS (
    SELECT DISTINCT attempt_id, full_name, run_time, target_location,
        {terms.number("source_count")} AS source_count, {terms.number("target_count")} AS target_count
    FROM copy_outcomes WHERE status = 'cloned'
)
SELECT * EXCLUDE (target_location), target_count - source_count AS difference,
    CASE WHEN target_location = '' THEN 'not_copied' WHEN difference IS NULL THEN 'unknown'
        WHEN difference = 0 THEN 'match' WHEN difference < 0 THEN 'short' ELSE 'over' END AS verdict
FROM counted
"""


def reconcile_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded target count with the source's commit log row counts as of the copy's start and end."""
    lake = Lake(spark, data_dir)
    return reconcile_counts.compare_with_logged_sizes(lake.outcomes, lake.log)


def _logged_size_sql(timestamp_column: str) -> str:
    return f"""(
        SELECT coalesce(sum(num_records), 0)::BIGINT FROM (
            SELECT num_records FROM file_log
            WHERE table_location = a.source_location AND committed_at <= a.{timestamp_column} AND file_path IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY commit_version DESC) = 1
                AND entry_type = 'add'))"""


RECONCILE_COUNTS_AS_OF_SQL = f"""
WITH {terms.ATTEMPTS_CTE},
sized AS (
    SELECT attempt_id, full_name, {terms.number("target_count")} AS target_count,
        {_logged_size_sql("started_at")} AS rows_at_start, {_logged_size_sql("finished_at")} AS rows_at_finish,
        (SELECT count(DISTINCT commit_version) FROM file_log WHERE table_location = a.source_location
            AND committed_at > a.started_at AND committed_at <= a.finished_at) AS commits_during
    FROM attempts a WHERE {terms.IS_SUCCESSFUL_COPY} AND finished_at IS NOT NULL
)
SELECT *, coalesce(target_count IN (rows_at_start, rows_at_finish), false) AS explained FROM sized
"""


def reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the files in each target folder with the source's live files at copy time."""
    lake = Lake(spark, data_dir)
    return reconcile_counts.compare_files(lake.outcomes, lake.log, lake.listing)


RECONCILE_FILES_SQL = f"""
WITH {terms.LAST_COPIES_CTE}, {terms.COPIED_FILES_CTE},
found AS (
    SELECT full_name, substr(object_path, length(target_location) + 2) AS file_path, size_bytes
    FROM storage_listing JOIN last_copies ON starts_with(object_path, target_location || '/')
    QUALIFY rank() OVER (PARTITION BY object_path ORDER BY length(target_location) DESC) = 1
)
SELECT full_name, file_path,
    CASE WHEN f.file_path IS NULL THEN 'absent' WHEN e.file_path IS NULL THEN 'extra'
        ELSE 'size_differs' END AS finding,
    e.size_bytes AS expected_bytes, f.size_bytes AS found_bytes
FROM copied_files e FULL JOIN found f USING (full_name, file_path)
WHERE e.file_path IS NULL OR f.file_path IS NULL OR e.size_bytes <> f.size_bytes
"""


def reconcile_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the source and target row counts for each copied table."""
    lake = Lake(spark, data_dir)
    return reconcile_content.recount(_get_last_copies(lake), lake.rows)


RECONCILE_RECOUNT_SQL = f"""
WITH {terms.LAST_COPIES_CTE},
counted AS (
    SELECT full_name, target_location,
        (SELECT count(*) FROM lake_rows WHERE table_location = source_location) AS source_rows,
        (SELECT count(*) FROM lake_rows WHERE table_location = target_location) AS target_rows
    FROM last_copies
)
SELECT *, source_rows = target_rows AS counts_match FROM counted
"""


def approx_distinct_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a key cardinality sketch per location and compare sketches to estimate whether a copy is missing keys."""
    lake = Lake(spark, data_dir)
    sketches_df = reconcile_content.key_sketches(lake.rows, RECORD_KEY)
    stored_df = write_table(
        sketches_df, f"{resolve_output_folder(spark, output, 'keys')}/sketches"
    )
    return reconcile_content.compare_sketches(_get_last_copies(lake), stored_df)


def sample_spot_check(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Check a deterministic sample of each copied table's records against the target, as evidence for sign-off."""
    lake = Lake(spark, data_dir)
    return reconcile_content.spot_check(
        _get_last_copies(lake), lake.rows, RECORD_KEY, sample_size
    )


SAMPLE_SPOT_CHECK_SQL = f"""
WITH {CONTENTS}
SELECT full_name, record_id, sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows,
    bool_and(in_source = in_target) AS same_content
FROM contents WHERE record_id IS NOT NULL GROUP BY full_name, record_id HAVING source_rows > 0
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY sha256(record_id::VARCHAR)) <= 20
"""


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target fingerprints for each copied table to find the date partitions to recopy."""
    lake = Lake(spark, data_dir)
    return reconcile_content.compare_partitions(
        _get_last_copies(lake), lake.rows, PARTITION
    )


# Returns all columns of ``reconcile_partitions`` except the two fingerprints.
PARTITION_COMPARISON_SQL = f"""
WITH {CONTENTS}
SELECT full_name, load_date, sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows,
    bool_and(in_source = in_target) AS same_content
FROM contents GROUP BY ALL
"""


def reconcile_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compare source and target column profiles to detect nulled values, truncation or type changes."""
    lake = Lake(spark, data_dir)
    return reconcile_content.compare_columns(_get_last_copies(lake), lake.rows, columns)


def _column_profile_sql(column: str) -> str:
    return f"""
    SELECT full_name, '{column}' AS column_name,
        count(*) FILTER (side = 'source' AND {column} IS NULL) AS source_nulls,
        count(*) FILTER (side = 'target' AND {column} IS NULL) AS target_nulls,
        count(DISTINCT {column}) FILTER (side = 'source') AS source_distinct,
        count(DISTINCT {column}) FILTER (side = 'target') AS target_distinct
    FROM last_copies LEFT JOIN sided USING (full_name) GROUP BY full_name"""


RECONCILE_COLUMNS_SQL = f"""
WITH {CONTENTS}
SELECT *, source_nulls = target_nulls AND source_distinct = target_distinct AS profiles_match
FROM ({" UNION ALL ".join(map(_column_profile_sql, PROFILED_COLUMNS))})
"""


def reconcile_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the missing, extra and altered records in each copy, and write out the full unmatched rows."""
    lake = Lake(spark, data_dir)
    unmatched_df = reconcile_content.leftover_rows(
        _get_last_copies(lake), lake.rows, PARTITION
    )
    stored_df = write_table(
        unmatched_df,
        f"{resolve_output_folder(spark, output, 'differences')}/leftover_rows",
    )
    return reconcile_content.record_findings(stored_df, RECORD_KEY)


RECONCILE_ROWS_SQL = f"""
WITH {CONTENTS}
SELECT full_name, record_id,
    sum(greatest(in_source - in_target, 0))::BIGINT AS source_only,
    sum(greatest(in_target - in_source, 0))::BIGINT AS target_only,
    CASE WHEN target_only = 0 THEN 'lost' WHEN source_only = 0 THEN 'extra' ELSE 'altered' END AS finding
FROM contents WHERE in_source <> in_target GROUP BY full_name, record_id
"""


def copy_patch_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite only the date partitions of each stored copy that differ from the source, then verify the result."""
    lake = Lake(spark, data_dir)
    store = FolderStore(spark, resolve_output_folder(spark, output, "patched-copies"))
    return patching.patch_copies(_get_last_copies(lake), lake.rows, PARTITION, store)


COPY_PATCH_PARTITIONS_SQL = f"""
WITH {terms.LAST_COPIES_CTE},
claims AS (
    SELECT full_name, count(DISTINCT source_location) OVER (PARTITION BY target_location) = 1 AS verified
    FROM last_copies
)
SELECT full_name, load_date,
    CASE WHEN target_rows = 0 THEN 'added' WHEN source_rows = 0 THEN 'removed' ELSE 'rewritten' END AS change,
    target_rows AS rows_before, if(verified, source_rows, target_rows) AS rows_after, verified
FROM ({PARTITION_COMPARISON_SQL}) JOIN claims USING (full_name) WHERE NOT same_content
"""
