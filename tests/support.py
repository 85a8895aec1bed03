"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.plans.launch import Launch
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.lake import SCHEMAS, Lake
from lakeferry.sources.literals import local_rows
from lakeferry.sources.versioned import VersionedTable

START = datetime(2025, 3, 1, tzinfo=UTC)

# Default values for non-nullable columns, used unless a test overrides them.
REQUIRED_COLUMN_DEFAULTS = {
    "job_runs": dict(
        run_time=START,
        run_date="d",
        schema_name="s",
        tables_to_clone="all",
        target_container="new",
        type_of_data="Non-Enterprise",
        config_params="{}",
    ),
    "catalog_tables": dict(db_name="db", table_name="tbl_t", is_temporary=False),
    "copy_outcomes": dict(
        run_time=START,
        run_date="d",
        db_name="db",
        db_location="",
        full_name="db.t",
        source_location="src",
        target_location="dst",
        status="cloned",
        started_at=START,
    ),
    "file_log": dict(
        table_location="src", commit_version=0, committed_at=START, entry_type="add"
    ),
    "storage_listing": dict(size_bytes=1, modified_at=START),
    "lake_rows": dict(
        table_location="src",
        file_path="f",
        ingested_at=START,
        load_date=date(2025, 3, 1),
    ),
    "cutover_log": dict(statement_id=0, kind="table", applied=True, executed_at=START),
    "released_paths": dict(released_at=START),
}

# Forces small inputs through the code paths used for large, skewed tables.
LARGE_LAKE_CONF = {
    "spark.lakeferry.minSliceRows": "1",
    "spark.lakeferry.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_launch(mode: str = "all", target_container: str = "new") -> Launch:
    return Launch("production", mode, "2025-05-01", target_container, "Non-Enterprise")


def create_df(spark: SparkSession, table_name: str, *records: dict) -> DataFrame:
    """Create a DataFrame with the schema of the given lake table."""
    return local_rows(
        spark,
        [REQUIRED_COLUMN_DEFAULTS.get(table_name, {}) | record for record in records],
        SCHEMAS[table_name],
    )


def write_parquet_file(path: Path, table_name: str, records: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [
                REQUIRED_COLUMN_DEFAULTS.get(table_name, {}) | record
                for record in records
            ],
            schema,
        ),
        path,
    )


def write_lake(spark: SparkSession, folder: Path, **tables: list[dict]) -> Lake:
    """Write a lake with the given rows, leaving all other tables empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return Lake(spark, str(folder))


def count_rows_by_value(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row, keyed by its ``repr``."""
    return Counter(
        repr(tuple(record.values())) for record in _as_arrow(data).to_pylist()
    )


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting a subset of columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(folder: str | Path, sql: str, setup: str | None = None) -> pa.Table:
    """Run a DuckDB query after registering the folder's tables as views and running any ``setup`` statements."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        if setup:
            connection.execute(setup)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str | Path, sql: str
) -> None:
    actual = _as_arrow(result)
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert count_rows_by_value(actual) == count_rows_by_value(expected)


def read_file_contents(folder: str | Path) -> dict[str, bytes]:
    """Read all files under a folder, keyed by relative path, so tests can check that a job left them unchanged."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scanned_paths() -> Iterator[list[str]]:
    """Record the paths passed to Spark's Parquet reader, which holds their full file listing on the driver."""
    recorded_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader: DataFrameReader, *paths: str) -> DataFrame:
        recorded_paths.extend(paths)
        return original_parquet(reader, *paths)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        yield recorded_paths


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass ``except Exception`` handlers."""


@contextmanager
def stop_before_publishing(name: str) -> Iterator[None]:
    """Simulate a crash after the table in folder ``name`` stages its files but before it publishes them."""

    def inject_crash(publish: Callable) -> Callable:
        def publish_or_crash(
            table: VersionedTable | BatchTable, *args, **kwargs
        ) -> None:
            if Path(table.folder).name == name:
                raise SimulatedCrash
            publish(table, *args, **kwargs)

        return publish_or_crash

    with pytest.MonkeyPatch.context() as patch:
        for table_class in (VersionedTable, BatchTable):
            patch.setattr(table_class, "publish", inject_crash(table_class.publish))
        yield
