"""Jobs that resolve the scope of a migration run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.naming import is_lake_format
from lakeferry.operators import inventory, launches, scope
from lakeferry.plans.migration import load_scope
from lakeferry.queries import terms
from lakeferry.queries.defaults import SUFFIX_SET, TYPE_OF_DATA
from lakeferry.sources.lake import Lake
from lakeferry.sources.metadata_db import MetadataConnection
from lakeferry.workspace import materialize


def run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's repaired configuration, mode, database suffix set and environment name."""
    return launches.parse_launch_parameters(Lake(spark, data_dir).launches)


RUN_PARAMETERS_SQL = r"""
WITH repaired AS (SELECT *, regexp_replace(config_params, ':\s*([,}])', ':""\1', 'g') AS text FROM job_runs),
parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS config FROM repaired
)
SELECT run_time, config IS NOT NULL AS config_ok,
    config ->> 'sql_servername' AS server_name, config ->> 'sql_server_username' AS user_name,
    config ->> 'auditsql_database' AS audit_database, config ->> 'ScopeName' AS scope_name,
    config ->> 'kv_de_spn_client_id' AS client_ref, config ->> 'kv_de_spn_tenant_id' AS tenant_ref,
    config ->> 'kv_de_spn_secret' AS secret_ref, config ->> 'kv_sql_server_password' AS password_ref,
    if(lower(tables_to_clone) = 'uncloned', 'rerun', 'full') AS run_mode,
    if(schema_name = 'frmwrkfdn', 'dev', 'prod') AS suffix_set,
    regexp_replace(environment, '[^A-Za-z]', '', 'g') AS env_letters
FROM parsed
"""


def scope_resolution(
    spark: SparkSession,
    data_dir: str,
    type_of_data: str = TYPE_OF_DATA,
    connection: MetadataConnection | None = None,
) -> DataFrame:
    """Return the sectors, containers and business groups in scope for ``type_of_data``."""
    return load_scope(Lake(spark, data_dir), type_of_data, connection).drop(
        "type_of_data"
    )


SCOPE_RESOLUTION_SQL = f"WITH {terms.SCOPE_CTE} SELECT sector_name, container_name, business_group_id FROM scope"


def scope_exclusions(
    spark: SparkSession, data_dir: str, type_of_data: str = TYPE_OF_DATA
) -> DataFrame:
    """Return each out-of-scope asset with the reason: an intentional exclusion or invalid metadata."""
    return scope.find_excluded_assets(Lake(spark, data_dir).metadata, type_of_data)


SCOPE_EXCLUSIONS_SQL = """
WITH configs AS (SELECT asset_id, count(DISTINCT container_name) AS named FROM data_asset_config GROUP BY ALL),
judged AS (
    SELECT coalesce(a.asset_id, c.asset_id) AS asset_id,
        CASE WHEN a.asset_id IS NULL THEN 'unknown_asset'
            WHEN s.sector_id IS NULL THEN 'no_sector'
            WHEN g.business_group_id IS NULL THEN 'no_group'
            WHEN t.target_id IS NULL THEN 'no_target'
            WHEN type_of_data IS DISTINCT FROM 'Non-Enterprise' THEN 'other_type'
            WHEN group_code = 'DF' THEN 'excluded_group'
            WHEN c.asset_id IS NULL THEN 'no_config'
            WHEN sector_name IS NULL OR named = 0 THEN 'unnamed' END AS reason,
        coalesce(named, 0) AS containers
    FROM data_asset a
    FULL JOIN configs c ON c.asset_id = a.asset_id
    LEFT JOIN sector_master s ON s.sector_id = a.sector_id
    LEFT JOIN business_group g ON g.business_group_id = a.business_group_id
    LEFT JOIN target_master t ON t.target_id = a.target_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def candidate_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the candidate database names for every type of data and suffix set."""
    return scope.generate_candidate_databases(
        materialize(scope.resolve_scope(Lake(spark, data_dir).metadata))
    )


CANDIDATE_DATABASES_SQL = f"""
WITH {terms.CANDIDATES_CTE}
SELECT type_of_data, suffix_set, db_name, count(*) AS spellings FROM spellings GROUP BY ALL
"""


def candidate_status(
    spark: SparkSession,
    data_dir: str,
    type_of_data: str = TYPE_OF_DATA,
    suffix_set: str = SUFFIX_SET,
) -> DataFrame:
    """Report whether each candidate database is missing, empty or has eligible tables, with its table counts."""
    lake = Lake(spark, data_dir)
    return inventory.get_candidate_status(
        load_scope(lake, type_of_data), suffix_set, lake.databases, lake.tables
    )


CANDIDATE_STATUS_SQL = f"""
WITH {terms.CANDIDATES_CTE}, {terms.ELIGIBLE_CTE},
counted AS (
    SELECT c.db_name, d.db_name IS NULL AS missing,
        (SELECT count(*) FROM catalog_tables t WHERE t.db_name = d.db_name) AS listed_tables,
        (SELECT count(*) FROM eligible t WHERE t.db_name = d.db_name) AS eligible_tables
    FROM candidates c LEFT JOIN catalog_databases d ON d.db_name = c.db_name
)
SELECT db_name,
    CASE WHEN missing THEN 'missing' WHEN listed_tables = 0 THEN 'empty'
        WHEN eligible_tables = 0 THEN 'no_match' ELSE 'has_tables' END AS state,
    listed_tables, eligible_tables
FROM counted
"""


def scope_coverage(
    spark: SparkSession, data_dir: str, type_of_data: str = TYPE_OF_DATA
) -> DataFrame:
    """Classify how each database matches the generated names: intended, accidental, case-insensitive only, or none."""
    lake = Lake(spark, data_dir)
    return inventory.classify_scope_coverage(
        load_scope(lake, type_of_data), lake.databases, lake.tables
    )


SCOPE_COVERAGE_SQL = f"""
WITH {terms.CANDIDATES_CTE},
names AS (SELECT * FROM spellings WHERE type_of_data = 'Non-Enterprise')
SELECT db_name,
    CASE WHEN db_name IN (SELECT db_name FROM names JOIN scope USING (sector_name, container_name)) THEN 'paired'
        WHEN db_name IN (SELECT db_name FROM names) THEN 'crossed'
        WHEN lower(db_name) IN (SELECT lower(db_name) FROM names) THEN 'case_only'
        ELSE 'unreached' END AS coverage,
    (SELECT count(*) FROM catalog_tables t WHERE t.db_name = d.db_name AND NOT is_temporary) AS table_count
FROM catalog_databases d
"""


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all catalog tables that satisfy the naming rule, regardless of scope."""
    lake = Lake(spark, data_dir)
    return inventory.get_eligible_tables(
        lake.databases.select("db_name"), lake.tables
    ).select(
        "full_name",
        "db_name",
        "table_name",
        "table_location",
        is_lake_format("table_format").alias("is_lake_format"),
    )


CATALOG_INVENTORY_SQL = f"""
WITH {terms.ELIGIBLE_CTE}
SELECT full_name, db_name, table_name, table_location, {terms.IS_LAKE_FORMAT} AS is_lake_format
FROM eligible JOIN catalog_databases USING (db_name)
"""


def migration_preflight(
    spark: SparkSession,
    data_dir: str,
    type_of_data: str = TYPE_OF_DATA,
    suffix_set: str = SUFFIX_SET,
) -> DataFrame:
    """List the databases and tables a run would process, with their locations and formats. Read-only."""
    lake = Lake(spark, data_dir)
    databases_df = inventory.filter_databases_in_scope(
        lake.databases, load_scope(lake, type_of_data), suffix_set
    )
    return inventory.build_preflight_report(databases_df, lake.tables)


MIGRATION_PREFLIGHT_SQL = f"""
WITH {terms.CANDIDATES_CTE}, {terms.ELIGIBLE_CTE}
SELECT db_name, full_name, db_location, table_format, table_location, detail_error
FROM catalog_databases JOIN candidates USING (db_name) LEFT JOIN eligible USING (db_name)
"""
