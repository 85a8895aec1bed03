"""Jobs that prepare the cutover from source to target locations. None of them modifies the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import cutover, retirement
from lakeferry.plans.launch import get_latest_full_launch
from lakeferry.plans.migration import build_launch_cutover
from lakeferry.queries import terms
from lakeferry.queries.defaults import (
    FILLED_CONTAINER,
    NEW_CONTAINER,
    resolve_output_folder,
)
from lakeferry.sources.lake import Lake
from lakeferry.sources.literals import no_rows


def migration_cutover_script(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cutover script for the latest full launch's tables and databases, including empty databases."""
    lake = Lake(spark, data_dir)
    launch = get_latest_full_launch(lake.launches)
    statements = (
        build_launch_cutover(lake, launch, lake.outcomes)
        if launch
        else no_rows(spark, cutover.CUTOVER_SCHEMA)
    )
    return cutover.write_script(
        statements, resolve_output_folder(spark, output, "cutover")
    )


MIGRATION_CUTOVER_SCRIPT_SQL = f"""
WITH {terms.CANDIDATES_CTE}, {terms.ELIGIBLE_CTE},
launch AS (SELECT * FROM job_runs WHERE lower(tables_to_clone) <> 'uncloned' ORDER BY run_time DESC LIMIT 1),
wanted AS (
    SELECT DISTINCT run_time, run_date, target_container, db_name FROM launch JOIN spellings USING (type_of_data)
    WHERE suffix_set = if(schema_name = 'frmwrkfdn', 'dev', 'prod')
),
report AS (SELECT * FROM copy_outcomes JOIN wanted USING (run_time, run_date, db_name) WHERE status = 'cloned'),
homes AS (
    SELECT 'database' AS kind, db_name, target_container, max(db_location) AS home FROM report GROUP BY ALL
    UNION ALL
    SELECT 'empty_database', db_name, target_container, db_location
    FROM catalog_databases JOIN wanted USING (db_name) ANTI JOIN eligible USING (db_name)
),
moves AS (
    SELECT 'table' AS kind, full_name AS object_name, arg_max(target_location, attempt_id) AS new_location
    FROM report WHERE target_location <> '' GROUP BY full_name
    UNION ALL SELECT kind, db_name, {terms.target_location_sql("home", "target_container")} FROM homes
)
SELECT *, {terms.alter_statement_sql("new_location")} AS statement FROM moves
"""


def cutover_rollback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rollback script that restores the source locations of copied tables and their databases."""
    statements = cutover.rollback_statements(Lake(spark, data_dir).outcomes)
    return cutover.write_script(
        statements, resolve_output_folder(spark, output, "rollback")
    )


CUTOVER_ROLLBACK_SQL = f"""
WITH {terms.LAST_COPIES_CTE},
moves AS (
    SELECT 'table' AS kind, full_name AS object_name, nullif(source_location, '') AS old_location FROM last_copies
    UNION ALL
    SELECT 'database', db_name, last(db_location ORDER BY run_time, attempt_id) FILTER (db_location <> '')
    FROM copy_outcomes WHERE db_name IN (SELECT db_name FROM last_copies) GROUP BY db_name
)
SELECT *, {terms.alter_statement_sql("old_location")} AS statement FROM moves
"""


def cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lake table's copy is complete and up to date, and whether its database can cut over."""
    lake = Lake(spark, data_dir)
    return cutover.readiness(lake.tables, lake.outcomes, lake.log)


CUTOVER_READINESS_SQL = f"""
WITH {terms.ELIGIBLE_CTE}, {terms.LAST_COPIES_CTE},
states AS (
    SELECT t.full_name, t.db_name,
        CASE WHEN c.full_name IS NULL THEN 'never_copied'
            WHEN EXISTS (FROM copy_outcomes f WHERE f.status = 'uncloned' AND f.full_name = c.full_name
                AND (f.run_time > c.run_time OR f.run_time = c.run_time AND f.attempt_id > c.attempt_id))
                THEN 'failed_since'
            WHEN t.table_location IS DISTINCT FROM c.source_location THEN 'moved'
            WHEN ({terms.number("source_count")} = {terms.number("target_count")}) IS NOT true THEN 'count_mismatch'
            WHEN EXISTS (FROM file_log l WHERE l.table_location = t.table_location AND committed_at > c.started_at)
                THEN 'stale'
            ELSE 'ready' END AS state
    FROM eligible t LEFT JOIN last_copies c ON c.full_name = t.full_name WHERE {terms.IS_LAKE_FORMAT}
)
SELECT *, bool_and(state = 'ready') OVER (PARTITION BY db_name) AS database_ready FROM states
"""


def cutover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List old and new partition locations of copied tables, since relocating a table does not update them."""
    lake = Lake(spark, data_dir)
    return cutover.partition_moves(lake.tables, lake.outcomes, lake.log)


CUTOVER_PARTITIONS_SQL = f"""
WITH {terms.LAST_COPIES_CTE}, {terms.LIVE_FILES_CTE},
folders AS (SELECT table_location AS source_location, regexp_replace(file_path, '/[^/]*$', '') AS partition_folder
    FROM live WHERE contains(file_path, '/'))
SELECT full_name, partition_folder, source_location || '/' || partition_folder AS old_location,
    target_location || '/' || partition_folder AS new_location, count(*) AS live_files
FROM catalog_tables JOIN last_copies USING (full_name) JOIN folders USING (source_location)
WHERE NOT is_temporary AND len(partition_columns) > 0 GROUP BY ALL
"""


def cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group databases that must cut over together because of shared locations or read dependencies."""
    lake = Lake(spark, data_dir)
    return cutover.switch_groups(lake.databases, lake.tables)


CUTOVER_GROUPS_SQL = """
WITH RECURSIVE listed AS (SELECT * FROM catalog_tables JOIN catalog_databases USING (db_name) WHERE NOT is_temporary),
links AS (
    SELECT a.db_name AS one, b.db_name AS other FROM listed a JOIN listed b USING (table_location)
    UNION
    SELECT a.db_name, b.db_name
    FROM (SELECT db_name, unnest(reads_from) AS full_name FROM listed) a JOIN listed b USING (full_name)
),
both_ways AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reach (db_name, member) AS (
    SELECT db_name, db_name FROM catalog_databases
    UNION SELECT db_name, other FROM reach JOIN both_ways ON one = member
)
SELECT db_name, min(member) AS group_name, count(*) AS group_size FROM reach GROUP BY db_name
"""


def cutover_view_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the views affected by each copied table's cutover, directly or transitively."""
    lake = Lake(spark, data_dir)
    return cutover.affected_views(lake.tables, lake.outcomes)


CUTOVER_VIEW_IMPACT_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT full_name AS reader, unnest(reads_from) AS source FROM catalog_tables WHERE NOT is_temporary
),
walks (view_name, table_name, steps) AS (
    SELECT reader, source, 1 FROM edges WHERE source IN (SELECT full_name FROM copy_outcomes WHERE {terms.IS_SUCCESSFUL_COPY})
    UNION
    SELECT reader, table_name, steps + 1 FROM walks JOIN edges ON source = view_name
    WHERE steps < (SELECT count(DISTINCT reader) FROM edges)
)
SELECT view_name, table_name, min(steps) AS distance FROM walks WHERE view_name <> table_name GROUP BY ALL
"""


def cutover_quiet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of day with the fewest commits per database, to schedule its write freeze and cutover."""
    lake = Lake(spark, data_dir)
    return cutover.quiet_hours(lake.tables, lake.log)


CUTOVER_QUIET_HOURS_SQL = """
WITH commits AS (
    SELECT db_name, table_location, commit_version, hour(make_timestamp(epoch_us(max(committed_at)))) AS committed_in
    FROM catalog_tables JOIN file_log USING (table_location) WHERE NOT is_temporary GROUP BY ALL
),
hours AS (
    SELECT db_name, slot::INT AS slot, count(*) FILTER (committed_in = slot) AS commits
    FROM commits, range(24) day (slot) GROUP BY ALL
)
SELECT db_name, first(slot ORDER BY commits, slot) AS quiet_hour, min(commits) AS quiet_commits,
    first(slot ORDER BY commits DESC, slot) AS peak_hour, max(commits) AS peak_commits
FROM hours GROUP BY db_name
"""


def source_retirement(
    spark: SparkSession,
    data_dir: str,
    target_containers: Sequence[str] = (NEW_CONTAINER, FILLED_CONTAINER),
) -> DataFrame:
    """Check whether each source container can be retired: no references remain and all data is copied or released."""
    return retirement.check_container_retirement(
        Lake(spark, data_dir), target_containers
    )


SOURCE_RETIREMENT_SQL = f"""
WITH exported AS (
    SELECT 'table' AS kind, full_name AS object_name, table_location AS path FROM catalog_tables WHERE NOT is_temporary
    UNION ALL SELECT 'database', db_name, db_location FROM catalog_databases
),
switched AS (
    SELECT kind, object_name, new_location AS path FROM cutover_log WHERE applied
    QUALIFY row_number() OVER (PARTITION BY kind, object_name ORDER BY executed_at DESC, statement_id DESC) = 1
),
logged AS (SELECT table_location AS path, max(committed_at) AS last_commit FROM file_log GROUP BY ALL),
copied AS (
    SELECT path FROM logged JOIN copy_outcomes ON source_location = path WHERE {terms.IS_SUCCESSFUL_COPY}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY run_time DESC, attempt_id DESC) = 1
        AND started_at >= last_commit AND {terms.number("source_count")} = {terms.number("target_count")}
),
accounted AS (
    SELECT object_path, max(path) AS owner, object_path[length(owner) + 2:] AS file
    FROM storage_listing JOIN copied ON starts_with(object_path, path || '/') GROUP BY object_path
),
unsaved AS (
    SELECT 'log' AS kind, path, 0 AS size_bytes FROM logged ANTI JOIN copied USING (path)
    UNION ALL
    SELECT 'object', object_path, size_bytes FROM storage_listing WHERE object_path NOT IN (
        SELECT object_path FROM accounted
        WHERE starts_with(file, '_delta_log/')
            OR EXISTS (FROM file_log WHERE table_location = owner AND file_path = file))
),
findings AS (
    FROM unsaved WHERE NOT EXISTS (FROM released_paths WHERE starts_with(path || '/', released_path || '/'))
    UNION ALL SELECT kind, path, 0 FROM switched
    UNION ALL SELECT kind, path, 0 FROM exported ANTI JOIN switched USING (kind, object_name)
    UNION ALL SELECT NULL, path, 0 FROM exported
    UNION ALL SELECT NULL, path, 0 FROM logged
    UNION ALL SELECT NULL, object_path, 0 FROM storage_listing
)
SELECT {terms.location_part_sql("path", 2)} AS host, {terms.location_part_sql("path", 1)} AS container,
    count(*) FILTER (kind = 'table') AS tables, count(*) FILTER (kind = 'database') AS databases,
    count(*) FILTER (kind = 'log') AS uncopied_tables, count(*) FILTER (kind = 'object') AS unaccounted_objects,
    sum(size_bytes)::BIGINT AS unaccounted_bytes, count(kind) = 0 AS can_retire
FROM findings WHERE container NOT IN ('unified', 'central-lake') GROUP BY host, container
"""
