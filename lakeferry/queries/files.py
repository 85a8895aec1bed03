"""Jobs that analyze the commit log and the storage listing without reading table data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from lakeferry.operators import commit_log, schema_changes, storage_checks
from lakeferry.queries import terms
from lakeferry.queries.defaults import START_OF_APRIL, resolve_output_folder
from lakeferry.sources.lake import Lake
from lakeferry.workspace import materialize, write_table


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file, byte and record counts for every lake table."""
    return commit_log.compute_table_sizes(Lake(spark, data_dir).log)


TABLE_SIZES_SQL = f"""
WITH {terms.LIVE_FILES_CTE},
logged AS (
    SELECT table_location, max(commit_version) AS latest_version, max(committed_at) AS last_commit_at
    FROM file_log GROUP BY ALL
)
SELECT logged.*, count(file_path) AS live_files, coalesce(sum(size_bytes), 0)::BIGINT AS live_bytes,
    coalesce(sum(num_records), 0)::BIGINT AS live_records, count(file_path) - count(num_records) AS uncounted_files
FROM logged LEFT JOIN live USING (table_location) GROUP BY ALL
"""


def snapshot_manifest(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = START_OF_APRIL,
    output: str | None = None,
) -> DataFrame:
    """Write a manifest of all live files as of ``instant`` so that counts and copies use the same snapshot."""
    live_files = commit_log.get_live_files(Lake(spark, data_dir).log, instant)
    manifest = live_files.withColumnRenamed(
        "commit_version", "added_version"
    ).withColumn("snapshot_at", lit(instant))
    return write_table(
        manifest, f"{resolve_output_folder(spark, output, 'snapshot')}/manifest"
    ).drop("snapshot_at")


SNAPSHOT_MANIFEST_SQL = """
SELECT table_location, file_path, commit_version AS added_version, size_bytes, num_records
FROM file_log WHERE file_path IS NOT NULL AND committed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY table_location, file_path ORDER BY commit_version DESC) = 1
    AND entry_type = 'add'
"""


def copy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each copy's lag in commits and in the files and bytes an incremental copy would transfer."""
    lake = Lake(spark, data_dir)
    return commit_log.compute_copy_lag(lake.outcomes, lake.log)


COPY_METRICS_SQL = f"""
WITH {terms.LAST_COPIES_CTE}, {terms.LIVE_FILES_CTE}, {terms.COPIED_FILES_CTE},
present_files AS (
    SELECT full_name, file_path, size_bytes FROM last_copies JOIN live ON table_location = source_location
),
files AS (
    SELECT full_name, o.file_path IS NOT NULL AS was_live, n.file_path IS NOT NULL AS is_live,
        o.size_bytes AS old_bytes, n.size_bytes AS new_bytes
    FROM copied_files o FULL JOIN present_files n USING (full_name, file_path)
),
behind AS (
    SELECT full_name, count(DISTINCT commit_version) AS commits_behind
    FROM last_copies LEFT JOIN file_log ON table_location = source_location AND committed_at > started_at GROUP BY ALL
)
SELECT full_name, count(*) FILTER (is_live) AS source_files,
    count(*) FILTER (NOT was_live) AS files_to_copy,
    coalesce(sum(new_bytes) FILTER (NOT was_live), 0)::BIGINT AS bytes_to_copy,
    count(*) FILTER (NOT is_live) AS files_to_remove,
    coalesce(sum(old_bytes) FILTER (NOT is_live), 0)::BIGINT AS bytes_to_remove,
    commits_behind
FROM behind LEFT JOIN files USING (full_name) GROUP BY full_name, commits_behind
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema and column mapping changes since each table's latest copy.

    A column mapping change requires clearing the target.
    """
    lake = Lake(spark, data_dir)
    return schema_changes.detect_schema_drift(lake.outcomes, lake.log)


SCHEMA_DRIFT_SQL = f"""
WITH {terms.LAST_COPIES_CTE},
definitions AS (
    SELECT full_name, era, coalesce(mapping_mode, 'none') AS mapping, schema_fields
    FROM last_copies JOIN file_log ON table_location = source_location, (VALUES ('old'), ('new')) eras (era)
    WHERE entry_type = 'meta' AND file_path IS NULL AND (era = 'new' OR committed_at <= started_at)
    QUALIFY row_number() OVER (PARTITION BY full_name, era ORDER BY commit_version DESC) = 1
),
fields AS (
    SELECT full_name, era, lower(field.field_name) AS item, field.field_type AS kind
    FROM (SELECT *, unnest(schema_fields) AS field, generate_subscripts(schema_fields, 1) AS place FROM definitions)
    WHERE item IS NOT NULL QUALIFY row_number() OVER (PARTITION BY full_name, era, item ORDER BY place) = 1
)
SELECT full_name, CASE WHEN o.era IS NULL THEN 'added' WHEN n.era IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
    item, o.kind AS old_value, n.kind AS new_value
FROM (FROM fields WHERE era = 'old') o FULL JOIN (FROM fields WHERE era = 'new') n USING (full_name, item)
WHERE (o.era IS NULL OR n.era IS NULL OR o.kind IS DISTINCT FROM n.kind)
    AND full_name IN (SELECT full_name FROM definitions WHERE era = 'old')
UNION ALL
SELECT full_name, 'mapping_mode', '', o.mapping, n.mapping
FROM definitions o JOIN definitions n USING (full_name) WHERE o.era = 'old' AND n.era = 'new' AND o.mapping <> n.mapping
"""


def missing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return live files that are missing or have a size mismatch, and write a manifest without the missing ones."""
    lake = Lake(spark, data_dir)
    file_checks = materialize(storage_checks.check_live_files(lake.log, lake.listing))
    storage_checks.repair_manifest(file_checks).write.parquet(
        f"{resolve_output_folder(spark, output, 'repair')}/manifest"
    )
    return file_checks.filter(isnotnull("problem"))


MISSING_FILES_SQL = f"""
WITH {terms.LIVE_FILES_CTE}
SELECT table_location, file_path, if(object_path IS NULL, 'missing', 'size_differs') AS problem,
    live.size_bytes AS logged_bytes, s.size_bytes AS stored_bytes, num_records
FROM live LEFT JOIN storage_listing s ON object_path = table_location || '/' || file_path
WHERE object_path IS NULL OR s.size_bytes <> live.size_bytes
"""


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan files in table folders. They are not copied, so review them before retiring a source."""
    lake = Lake(spark, data_dir)
    return storage_checks.find_orphan_files(lake.log, lake.listing)


ORPHAN_FILES_SQL = f"""
WITH {terms.LIVE_FILES_CTE},
owned AS (
    SELECT *, substr(object_path, length(table_location) + 2) AS file_path
    FROM storage_listing
    JOIN (SELECT DISTINCT table_location FROM file_log) ON starts_with(object_path, table_location || '/')
    QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY length(table_location) DESC) = 1
)
SELECT object_path, table_location, if(entry_type IS NULL, 'never_logged', 'removed') AS reason,
    owned.size_bytes, modified_at
FROM owned LEFT JOIN deciding_entries USING (table_location, file_path)
WHERE entry_type IS DISTINCT FROM 'add' AND NOT regexp_matches('/' || file_path, '/[_.]')
"""


def lake_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile catalog locations with the commit log to identify lake tables, including unregistered ones."""
    lake = Lake(spark, data_dir)
    return commit_log.reconcile_lake_tables(lake.tables, lake.log)


LAKE_TABLE_CHECK_SQL = f"""
WITH registered AS (
    SELECT table_location, count(*) AS entries, bool_or({terms.IS_LAKE_FORMAT}) AS declared
    FROM catalog_tables WHERE NOT is_temporary AND table_location IS NOT NULL GROUP BY ALL
),
logged AS (SELECT table_location, max(commit_version) AS latest_version FROM file_log GROUP BY ALL)
SELECT table_location,
    CASE WHEN entries IS NULL THEN 'unregistered'
        WHEN declared THEN if(latest_version IS NULL, 'no_log', 'lake_table')
        ELSE if(latest_version IS NULL, 'other_format', 'mislabeled') END AS verdict,
    coalesce(entries, 0) AS catalog_entries, latest_version
FROM registered FULL JOIN logged USING (table_location)
"""


def last_intact_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest version of each table that can still be copied in full."""
    lake = Lake(spark, data_dir)
    return storage_checks.find_intact_versions(lake.log, lake.listing)


LAST_INTACT_VERSION_SQL = """
WITH versions AS (SELECT DISTINCT table_location, commit_version AS version FROM file_log),
broken AS (
    SELECT DISTINCT table_location, version, true AS is_broken
    FROM versions JOIN file_log USING (table_location)
    WHERE commit_version <= version AND file_path IS NOT NULL
        AND table_location || '/' || file_path NOT IN (SELECT object_path FROM storage_listing)
    GROUP BY table_location, version, file_path HAVING arg_max(entry_type, commit_version) = 'add'
)
SELECT table_location, max(version) AS latest_version, max(version) FILTER (is_broken IS NULL) AS intact_version,
    count(*) FILTER (is_broken IS NULL) AS intact_versions
FROM versions LEFT JOIN broken USING (table_location, version) GROUP BY ALL
"""


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes for every folder level of the source and target containers."""
    return storage_checks.compute_folder_totals(Lake(spark, data_dir).listing)


STORAGE_ROLLUP_SQL = """
WITH slashes AS (
    SELECT * FROM (SELECT *, unnest(generate_series(1, length(object_path))) AS place FROM storage_listing)
    WHERE object_path[place] = '/' AND (instr(object_path, '://') = 0 OR place > instr(object_path, '://') + 2)
)
SELECT left(object_path, place - 1) AS folder, count(*) AS objects,
    count(*) FILTER (NOT contains(substr(object_path, place + 1), '/')) AS direct_objects,
    sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM slashes GROUP BY folder
"""


def approx_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size percentiles per container to show where very small or large files will slow the copy."""
    return storage_checks.estimate_file_size_quantiles(Lake(spark, data_dir).listing)
