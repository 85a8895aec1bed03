"""Jobs that plan target locations and assign tables to copy workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators import placement
from lakeferry.queries import terms
from lakeferry.queries.defaults import FILLED_CONTAINER, NEW_CONTAINER
from lakeferry.sources.lake import Lake
from lakeferry.sources.requests import WORKERS


def location_mapping(
    spark: SparkSession, data_dir: str, target_container: str = NEW_CONTAINER
) -> DataFrame:
    """Return the container, account, path, target location and copy statement for each table and database."""
    lake = Lake(spark, data_dir)
    return placement.map_locations(lake.databases, lake.tables, target_container)


LOCATION_MAPPING_SQL = f"""
WITH objects AS (
    SELECT 'table' AS kind, full_name AS object_name, table_location AS place, {terms.IS_LAKE_FORMAT} AS is_copied
    FROM catalog_tables WHERE NOT is_temporary
    UNION ALL SELECT 'database', db_name, db_location, false FROM catalog_databases
)
SELECT kind, object_name,
    {terms.location_part_sql("place", 1)} AS container,
    string_split({terms.location_part_sql("place", 2)}, '.')[1] AS account,
    {terms.location_part_sql("place", 3)} AS rest_path,
    {terms.target_location_sql("place", "'unified'")} AS target_location,
    CASE WHEN is_copied THEN {terms.copy_statement("place", "target_location")} END AS copy_statement
FROM objects
"""


def location_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table pairs with identical or nested locations, where clearing one target would damage both."""
    return placement.find_overlapping_tables(Lake(spark, data_dir).tables)


TABLE_FOLDERS = """
placed AS (
    SELECT full_name, rtrim(table_location, '/') AS folder FROM catalog_tables WHERE NOT is_temporary AND folder <> ''
)"""

LOCATION_OVERLAPS_SQL = f"""
WITH {TABLE_FOLDERS}
SELECT o.full_name AS outer_name, i.full_name AS inner_name, 'same' AS relation, '' AS sub_path
FROM placed o JOIN placed i ON i.folder = o.folder AND o.full_name < i.full_name
UNION ALL
SELECT o.full_name, i.full_name, 'nested', substr(i.folder, length(o.folder) + 2)
FROM placed o JOIN placed i ON starts_with(i.folder, o.folder || '/')
"""


def location_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping tables that must be copied and cleared together, returning one row per table."""
    return placement.find_overlap_groups(Lake(spark, data_dir).tables)


LOCATION_OVERLAP_GROUPS_SQL = f"""
WITH {TABLE_FOLDERS},
rooted AS (
    SELECT i.full_name, i.folder, arg_min(o.folder, length(o.folder)) AS root_folder
    FROM placed o JOIN placed i ON starts_with(i.folder || '/', o.folder || '/') GROUP BY ALL
)
SELECT full_name, root_folder, substr(folder, length(root_folder) + 2) AS sub_path,
    count(*) OVER (PARTITION BY root_folder) AS group_tables
FROM rooted QUALIFY group_tables > 1
"""


def target_capacity(
    spark: SparkSession, data_dir: str, target_container: str = FILLED_CONTAINER
) -> DataFrame:
    """What the target container must hold on each storage host, and what it holds already."""
    lake = Lake(spark, data_dir)
    return placement.compute_target_capacity(
        lake.tables, lake.log, lake.listing, target_container
    )


TARGET_CAPACITY_SQL = f"""
WITH {terms.LIVE_FILES_CTE},
sources AS (
    SELECT DISTINCT table_location,
        {terms.location_part_sql("table_location", 1)} AS container, {terms.location_part_sql("table_location", 2)} AS host
    FROM catalog_tables WHERE NOT is_temporary AND {terms.IS_LAKE_FORMAT} AND host IS NOT NULL
),
hosts AS (
    SELECT host, count(DISTINCT container) AS containers, count(DISTINCT table_location) AS locations,
        count(file_path) AS live_files, coalesce(sum(size_bytes), 0)::BIGINT AS live_bytes
    FROM sources LEFT JOIN live USING (table_location) GROUP BY host
)
SELECT hosts.*, count(object_path) AS target_objects, coalesce(sum(size_bytes), 0)::BIGINT AS target_bytes
FROM hosts LEFT JOIN storage_listing ON starts_with(object_path, 'abfss://central-lake@' || host || '/')
GROUP BY ALL
"""


def target_occupancy(
    spark: SparkSession, data_dir: str, target_container: str = FILLED_CONTAINER
) -> DataFrame:
    """Classify what each table's copy would overwrite: nothing, a previous attempt, or unrelated data."""
    lake = Lake(spark, data_dir)
    return placement.classify_target_occupancy(
        lake.tables, lake.outcomes, lake.listing, target_container
    )


TARGET_OCCUPANCY_SQL = f"""
WITH {terms.ELIGIBLE_CTE},
planned AS (
    SELECT full_name, {terms.target_location_sql("table_location", "'central-lake'")} AS target
    FROM eligible WHERE {terms.IS_LAKE_FORMAT} AND target IS NOT NULL
),
owned AS (
    SELECT target, size_bytes
    FROM storage_listing JOIN (SELECT DISTINCT target FROM planned) ON starts_with(object_path, target || '/')
    QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY length(target) DESC) = 1
),
filled AS (
    SELECT full_name, target, count(size_bytes) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM planned LEFT JOIN owned USING (target) GROUP BY ALL
)
SELECT full_name, target AS target_location,
    CASE WHEN target IN (SELECT table_location FROM catalog_tables WHERE NOT is_temporary) THEN 'catalog_table'
        WHEN objects = 0 THEN 'nothing'
        WHEN target IN (SELECT target_location FROM copy_outcomes WHERE status = 'cloned') THEN 'earlier_copy'
        WHEN target IN (SELECT target_location FROM copy_outcomes) THEN 'failed_copy'
        ELSE 'foreign_objects' END AS occupant,
    objects, total_bytes
FROM filled
"""


def copy_worker_balance(
    spark: SparkSession, data_dir: str, workers: int = WORKERS
) -> DataFrame:
    """Assign lake tables to copy workers by size to avoid stragglers within each database."""
    lake = Lake(spark, data_dir)
    return placement.balance_workers(lake.tables, lake.log, workers)


COPY_WORKER_BALANCE_SQL = f"""
WITH {terms.LIVE_FILES_CTE},
sized AS (
    SELECT full_name, db_name, coalesce(sum(greatest(size_bytes, 0)), 0)::BIGINT AS live_bytes
    FROM catalog_tables LEFT JOIN live USING (table_location)
    WHERE NOT is_temporary AND table_location IN (SELECT table_location FROM file_log) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY db_name ORDER BY live_bytes DESC, full_name) - 1 AS place FROM sized
)
SELECT full_name, db_name, live_bytes, if(place // 8 % 2 = 0, 1 + place % 8, 8 - place % 8)::INT AS worker FROM ranked
"""
