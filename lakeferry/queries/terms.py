"""SQL expressions and common table expressions (CTEs) shared by the jobs' queries."""

MAPPABLE_PATTERN = r"'(?s)^abfss://([^/@]+)@([^/@]*\.net)(/.*)?$'"


def is_mappable_sql(location: str) -> str:
    return f"regexp_full_match({location}, {MAPPABLE_PATTERN})"


def location_part_sql(location: str, group: int) -> str:
    return f"CASE WHEN {is_mappable_sql(location)} THEN regexp_extract({location}, {MAPPABLE_PATTERN}, {group}) END"


def target_location_sql(location: str, container: str) -> str:
    source_container, host, path = (
        location_part_sql(location, group) for group in (1, 2, 3)
    )
    return f"'abfss://' || {container} || '@' || {host} || '/' || {source_container} || {path}"


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN CAST({expr} AS BIGINT) END"


def copy_statement(source: str, target: str) -> str:
    return f"'CREATE OR REPLACE TABLE delta.`' || {target} || '` CLONE delta.`' || {source} || '`'"


def alter_statement_sql(location: str) -> str:
    return rf"""'ALTER ' || if(kind = 'table', 'TABLE ', 'DATABASE ') || object_name || ' SET LOCATION '''
        || replace(replace({location}, '\', '\\'), '''', '\''') || ''''"""


IS_LAKE_FORMAT = (
    r"coalesce(regexp_full_match(lower(table_format), '\s*delta\s*'), false)"
)
IS_SUCCESSFUL_COPY = "status = 'cloned' AND target_location <> ''"

SCOPE_CTE = """
scopes AS (
    SELECT DISTINCT type_of_data, sector_name, container_name, business_group_id
    FROM data_asset
    JOIN data_asset_config USING (asset_id)
    JOIN sector_master USING (sector_id)
    JOIN business_group USING (business_group_id)
    JOIN target_master USING (target_id)
    WHERE group_code IS DISTINCT FROM 'DF'
),
scope AS (SELECT * FROM scopes WHERE type_of_data = 'Non-Enterprise')"""

CANDIDATES_CTE = f"""{SCOPE_CTE},
suffixes AS (
    SELECT suffix_set, unnest(['_bronze', '_bronze_raw', '_bronze_dqerror', '_bronze_raw_dqerror']) || tail AS suffix
    FROM (VALUES ('prod', ''), ('dev', '_dev')) sets (suffix_set, tail)
),
spellings AS (
    SELECT *, 'fdn_' || replace(lower(sector_name) || '_' || container_name, '-', '_') || suffix AS db_name
    FROM (SELECT DISTINCT type_of_data, sector_name FROM scopes WHERE sector_name IS NOT NULL)
    JOIN (SELECT DISTINCT type_of_data, container_name FROM scopes WHERE container_name IS NOT NULL)
        USING (type_of_data), suffixes
),
candidates AS (
    SELECT DISTINCT db_name FROM spellings WHERE type_of_data = 'Non-Enterprise' AND suffix_set = 'prod'
)"""

ELIGIBLE_CTE = """
eligible AS (
    SELECT * FROM catalog_tables
    WHERE NOT is_temporary AND (NOT contains(lower(db_name), 'bronze') OR starts_with(lower(table_name), 'tbl_'))
)"""

ATTEMPTS_CTE = """
attempts AS (SELECT DISTINCT * FROM copy_outcomes)"""

LAST_COPIES_CTE = f"""
last_copies AS (
    SELECT * FROM copy_outcomes WHERE {IS_SUCCESSFUL_COPY}
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY run_time DESC, attempt_id DESC) = 1
)"""

FAILURE_AUDIT_CTE = """
failure_audit AS (
    SELECT DISTINCT * FROM copy_outcomes WHERE status = 'uncloned'
    QUALIFY run_time = max(run_time) OVER (PARTITION BY db_name)
)"""

LIVE_FILES_CTE = """
deciding_entries AS (
    SELECT * FROM file_log WHERE file_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_location, file_path ORDER BY commit_version DESC) = 1
),
live AS (SELECT * FROM deciding_entries WHERE entry_type = 'add')"""

# The files that were live when each table's latest copy started. Requires LAST_COPIES_CTE.
COPIED_FILES_CTE = """
copied_files AS (
    SELECT full_name, file_path, size_bytes
    FROM last_copies JOIN file_log ON table_location = source_location AND committed_at <= started_at
    WHERE file_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY full_name, file_path ORDER BY commit_version DESC) = 1
        AND entry_type = 'add'
)"""
