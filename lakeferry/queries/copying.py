"""Jobs that copy individual tables or their files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from lakeferry.operators import table_copy
from lakeferry.operators.catch_up import RECORD_KEY, RecordStateStore
from lakeferry.operators.file_copy import copy_parquet_tables
from lakeferry.queries.defaults import resolve_output_folder
from lakeferry.sources.feeds import split_by_time
from lakeferry.sources.lake import Lake
from lakeferry.sources.versioned import VersionedTable

CATCH_UP_BORDERS = (datetime(2025, 3, 10, tzinfo=UTC), datetime(2025, 4, 7, tzinfo=UTC))
PLAIN_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def copy_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "lake_rows",
    output: str | None = None,
) -> DataFrame:
    """Make a full copy of a table with any schema and return the copied rows."""
    target = VersionedTable(spark, resolve_output_folder(spark, output, "copy"))
    table_copy.copy_table(Lake(spark, data_dir).table(table), target)
    return target.read()


COPY_TABLE_SQL = "SELECT * FROM lake_rows"


def copy_partitioned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the lake's rows partitioned by site and return aggregates for each target partition."""
    target = VersionedTable(
        spark, resolve_output_folder(spark, output, "partitioned-copy")
    )
    table_copy.copy_table(
        Lake(spark, data_dir).rows, target, partition_by=["site_code"]
    )
    return (
        target.read()
        .groupBy("site_code")
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("records"),
            F.sum("amount").alias("amount_sum"),
        )
    )


COPY_PARTITIONED_SQL = """
SELECT site_code, count(*) AS row_count, count(DISTINCT record_id) AS records, sum(amount)::DECIMAL(28, 4) AS amount_sum
FROM lake_rows GROUP BY site_code
"""


def copy_files_verbatim(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = PLAIN_TABLES,
    output: str | None = None,
) -> DataFrame:
    """Copy each table's files byte for byte, verify them in a second pass, and count the copied rows."""
    return copy_parquet_tables(
        Lake(spark, data_dir).files(tables),
        resolve_output_folder(spark, output, "file-copy"),
    )


def copy_catch_up_merge(
    spark: SparkSession,
    data_dir: str,
    borders: Sequence[datetime] = CATCH_UP_BORDERS,
    output: str | None = None,
) -> DataFrame:
    """Load rows ingested before the first boundary, merge later batches, and return the current records."""
    target = RecordStateStore(spark, resolve_output_folder(spark, output, "catch-up"))
    for period, changes in split_by_time(
        Lake(spark, data_dir).rows, "ingested_at", borders
    ).items():
        target.merge(changes, batch=period)
    return target.settle().select(*RECORD_KEY, "ingested_at", "amount")


COPY_CATCH_UP_MERGE_SQL = """
SELECT table_location, record_id, ingested_at, amount FROM lake_rows WHERE record_id IS NOT NULL
QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
    PARTITION BY table_location, record_id
    ORDER BY ingested_at DESC, change_type IS DISTINCT FROM 'delete', amount DESC NULLS LAST)
"""
