"""Access to a lake's tables: metadata, catalog, commit log, storage listing, row data and run history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, regexp_extract, regexp_replace
from pyspark.sql.types import StructType

from lakeferry.sources.storage import Storage, list_files, escape_glob

MAX_MASTER_LIST_BYTES = 1024 * 1024

SCHEMAS = {
    "sector_master": "sector_id bigint, sector_name string",
    "business_group": "business_group_id bigint, group_code string",
    "target_master": "target_id bigint, type_of_data string",
    "data_asset": "asset_id bigint, sector_id bigint, business_group_id bigint, target_id bigint",
    "data_asset_config": "asset_id bigint, container_name string",
    "job_runs": """
        run_time timestamp, run_date string, schema_name string, tables_to_clone string,
        target_container string, type_of_data string, config_params string, environment string""",
    "catalog_databases": "db_name string, db_location string",
    "catalog_tables": """
        full_name string, db_name string, table_name string, is_temporary boolean, table_format string,
        table_location string, partition_columns array<string>, reads_from array<string>,
        detail_error string""",
    "copy_outcomes": """
        attempt_id bigint, run_time timestamp, run_date string, db_name string, db_location string,
        full_name string, source_location string, target_location string, source_count string,
        target_count string, status string, error_reason string, started_at timestamp,
        finished_at timestamp, files_copied bigint""",
    "file_log": """
        table_location string, commit_version bigint, committed_at timestamp, entry_type string,
        file_path string, size_bytes bigint, num_records bigint, mapping_mode string,
        schema_fields array<struct<field_name: string, field_type: string>>""",
    "storage_listing": "object_path string, size_bytes bigint, modified_at timestamp",
    "lake_rows": """
        table_location string, file_path string, record_id bigint, change_type string,
        event_time timestamp, ingested_at timestamp, load_date date, site_code string,
        amount decimal(18, 4), tags array<string>, origin struct<feed: string, line_no: int>,
        raw_key binary, payload string""",
    "cutover_log": """
        statement_id bigint, kind string, object_name string, new_location string, applied boolean,
        executed_at timestamp, error_reason string""",
    "released_paths": "released_path string, released_at timestamp, released_by string",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns from its declared schema."""


class Metadata(NamedTuple):
    """The five metadata tables that describe data ownership and storage locations."""

    assets: DataFrame
    configs: DataFrame
    sectors: DataFrame
    groups: DataFrame
    targets: DataFrame


class Lake:
    """A folder with one Parquet table, ``<name>.parquet``, per entry in ``SCHEMAS``.

    Tables are loaded lazily, so only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or with its stored schema if none is declared.

        The stored columns are validated first, because the Parquet reader would fill a missing column with
        nulls and the migration would silently become a no-op.
        """
        raw_df = self.spark.read.parquet(escape_glob(self.path(name)))
        return self._as_declared(name, raw_df) if name in SCHEMAS else raw_df

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table declared in ``SCHEMAS`` by writing new files to its folder."""
        self.check_appendable(name)
        self._as_declared(name, df).write.mode("append").parquet(self.path(name))

    def check_appendable(self, *names: str) -> None:
        storage = Storage(self.spark, self.folder)
        for path in map(self.path, names):
            if storage.exists(path) and storage.is_file(path):
                raise NotADirectoryError(
                    f"{path} is a single file; rows can only be added to a folder of files"
                )

    def _as_declared(self, name: str, df: DataFrame) -> DataFrame:
        expected_schema = StructType.fromDDL(SCHEMAS[name])
        missing_columns = [
            column for column in expected_schema.names if column not in df.columns
        ]
        if missing_columns:
            raise MissingColumnsError(
                f"Table {name} at {self.path(name)} lacks: {', '.join(missing_columns)}"
            )
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in expected_schema
            )
        )

    def files(self, names: Sequence[str]) -> DataFrame:
        """List several tables' files in one ``list_files`` call, with ``table_name`` and table-relative paths."""
        files_df = list_files(
            self.spark, self.folder, only=[f"{name}.parquet" for name in names]
        )
        return files_df.withColumns(
            {
                "table_name": regexp_extract("file_path", r"\A([^/]*)\.parquet", 1),
                "file_path": regexp_replace("file_path", r"\A[^/]*/", ""),
            }
        )

    def master_list(self, name: str) -> DataFrame:
        """Read a lookup table that large tables join on a few hot keys, with a broadcast hint if it is small enough.

        A larger lookup table is shuffled, and adaptive query execution handles the skewed join keys.
        """
        df = self.table(name)
        size_bytes = Storage(self.spark, self.folder).count_bytes(self.path(name))
        return broadcast(df) if size_bytes <= MAX_MASTER_LIST_BYTES else df

    @cached_property
    def metadata(self) -> Metadata:
        return Metadata(
            assets=self.table("data_asset"),
            configs=self.table("data_asset_config"),
            sectors=self.master_list("sector_master"),
            groups=self.master_list("business_group"),
            targets=self.master_list("target_master"),
        )

    @cached_property
    def launches(self) -> DataFrame:
        """One row per migration run, with its raw input parameters."""
        return self.table("job_runs")

    @cached_property
    def databases(self) -> DataFrame:
        """The databases registered in the catalog."""
        return self.table("catalog_databases")

    @cached_property
    def tables(self) -> DataFrame:
        """The tables and views registered in the catalog, with their ``DESCRIBE`` results."""
        return self.table("catalog_tables")

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per-table copy outcomes from previous runs; may contain duplicate or late-arriving rows."""
        return self.table("copy_outcomes")

    @cached_property
    def log(self) -> DataFrame:
        """The commit history of the source tables; may contain duplicate or late-arriving rows."""
        return self.table("file_log")

    @cached_property
    def listing(self) -> DataFrame:
        """The objects in the source and target containers."""
        return self.table("storage_listing")

    @cached_property
    def rows(self) -> DataFrame:
        """The rows of the source tables and their previous copies, tagged with table location and file path."""
        return self.table("lake_rows")

    @cached_property
    def statements(self) -> DataFrame:
        """The catalog statements executed after the export; may contain duplicate or late-arriving rows."""
        return self.table("cutover_log")

    @cached_property
    def released(self) -> DataFrame:
        """The objects and folders released by their owners, which do not need to be copied."""
        return self.table("released_paths")
