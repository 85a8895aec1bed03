"""Tests for metadata sources and intermediate table storage."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from lakeferry.queries import scope
from lakeferry.sources.lake import Lake, MissingColumnsError
from lakeferry.sources.metadata_db import MetadataConnection
from lakeferry.workspace import materialize, get_shared_folder
from tests.support import assert_matches_sql, run_sql, to_sorted_tuples

# The server, user and password are dummy values.
PASSWORD = "made-up-password"
CONFIG = """{"sql_servername": "sql.example.net", "auditsql_database": "meta", "sql_server_username": "mover",
    "kv_de_spn_secret": , "ScopeName": "vault", "kv_sql_server_password": "entry"}"""

# Expose the lake's metadata using the table and column names of the metadata database.
METADATA_DATABASE_SQL = """
CREATE SCHEMA mover;
CREATE VIEW mover.DataAsset (Id, SectorId, BusinessGroupId, TargetId) AS FROM data_asset;
CREATE VIEW mover.DataAssetConfig (DataAssetId, AdlsContainerName) AS FROM data_asset_config;
CREATE VIEW mover.SectorMaster (Id, SectorName) AS FROM sector_master;
CREATE VIEW mover.BusinessGroup (Id, Code) AS FROM business_group;
CREATE VIEW mover.TargetMaster (Id, TypeOfData) AS FROM target_master;
"""


@pytest.fixture
def connection(spark):
    return MetadataConnection.from_config(
        spark, CONFIG, lambda *secret_ref: {("vault", "entry"): PASSWORD}[secret_ref]
    )


def test_error_lists_missing_column(spark, tmp_path):
    spark.range(1).toDF("sector_id").write.parquet(f"{tmp_path}/sector_master.parquet")
    with pytest.raises(
        MissingColumnsError, match="sector_master .* lacks: sector_name"
    ):
        Lake(spark, tmp_path).table("sector_master")


def test_tables_are_read_with_declared_schema(spark, tmp_path):
    raw_df = spark.sql("SELECT 'x' AS other, 'West' AS sector_name, 1 AS sector_id")
    raw_df.write.parquet(f"{tmp_path}/sector_master.parquet")
    assert Lake(spark, tmp_path).table("sector_master").dtypes == [
        ("sector_id", "bigint"),
        ("sector_name", "string"),
    ]


def test_type_of_data_filter_is_safe_from_sql_injection(spark, awkward_dir):
    assert scope.scope_resolution(spark, awkward_dir, "x' OR '1' = '1").isEmpty()


def test_connection_is_built_from_config_and_hides_password_in_repr(connection):
    assert connection.url == "jdbc:sqlserver://sql.example.net;databaseName=meta"
    assert connection.reader_options()["password"] == PASSWORD
    assert PASSWORD not in repr(connection)


def test_rejects_invalid_connection_config(spark):
    with pytest.raises(ValueError, match="no value for: sql_servername"):
        MetadataConnection.from_config(
            spark, CONFIG.replace('"sql.example.net"', ""), lambda *secret_ref: PASSWORD
        )
    with pytest.raises(ValueError, match="Not a plain schema name"):
        MetadataConnection("jdbc:none", "mover; DROP TABLE t", "mover", PASSWORD)


def test_case_insensitive_database_is_queried_once_and_matches_reference_sql(
    spark, awkward_dir, connection
):
    case_insensitive_sql = f"SET default_collation = 'nocase'; {METADATA_DATABASE_SQL}"
    query_result = run_sql(
        awkward_dir, connection.reader_options()["query"], setup=case_insensitive_sql
    )
    with mock.patch.object(
        DataFrameReader, "load", return_value=spark.createDataFrame(query_result)
    ) as mock_load:
        scope_df = scope.scope_resolution(
            spark, "no such folder", connection=connection
        )
    assert mock_load.call_count == 1
    assert_matches_sql(scope_df, awkward_dir, scope.SCOPE_RESOLUTION_SQL)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(2))
    assert to_sorted_tuples(materialized_df) == [(0,), (1,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
