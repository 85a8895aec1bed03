"""Read the session's live catalog into DataFrames. Failed lookups are returned as rows with an error message."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
)
from pyspark.sql.types import StructType

from lakeferry.functions.naming import LAKE_FORMAT
from lakeferry.functions.values import quoted_name
from lakeferry.sources.requests import WORKERS, format_error, fetch_for_each
from lakeferry.sources.storage import Storage, escape_glob
from lakeferry.workspace import new_scratch_folder

LISTING_SCHEMA = """
    db_name string, db_location string, db_error string, table_name string, full_name string,
    is_temporary boolean, information string"""
DETAIL_SCHEMA = "table_format string, table_location string, partition_columns array<string>, detail_error string"


def list_databases(spark: SparkSession) -> DataFrame:
    """Return the ``db_name`` of every database in the current catalog."""
    return spark.sql("SHOW DATABASES").select(
        btrim("namespace", lit("`")).alias("db_name")
    )


def list_tables(databases_df: DataFrame, workers: int = WORKERS) -> DataFrame:
    """List the permanent tables and views in each ``db_name``, along with the database location.

    An empty database or a failed lookup yields one row with a null ``table_name``; failures also set ``db_error``.
    ``information`` holds the table's description as text, if the catalog could describe the whole database in a
    single request. Spark writes each listing directly to the shared scratch folder.
    """
    spark = databases_df.sparkSession
    folder = new_scratch_folder(spark, "listings")
    Storage(spark, folder).make_folder(folder)

    def write_listing(database: Row) -> Iterable[dict]:
        db_metadata = {"db_name": database.db_name}
        try:
            name = quoted_name(database.db_name)
            # Unlike table locations, database locations are percent-encoded.
            db_metadata["db_location"] = unquote(
                dict(spark.sql(f"DESCRIBE DATABASE {name}").collect())["Location"]
            )
            listing_df = _show_tables(spark, name).filter("NOT isTemporary")
        except Exception as error:
            return [db_metadata | {"db_error": format_error(error)}]
        if listing_df.isEmpty():
            return [db_metadata]
        tables_df = listing_df.select(
            *(lit(value).alias(column) for column, value in db_metadata.items()),
            col("tableName").alias("table_name"),
            concat(lit(f"{database.db_name}."), "tableName").alias("full_name"),
            col("isTemporary").alias("is_temporary"),
            col("information").cast("string"),
        )
        # Concurrent writes cannot share an output folder.
        tables_df.write.parquet(f"{folder}/{uuid.uuid4().hex}")
        return []

    no_tables_df = fetch_for_each(
        databases_df.select("db_name").distinct(),
        write_listing,
        LISTING_SCHEMA,
        workers,
    )
    reader = spark.read.schema(LISTING_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(escape_glob(folder)).unionByName(no_tables_df)


def _show_tables(spark: SparkSession, database: str) -> DataFrame:
    try:
        return spark.sql(f"SHOW TABLE EXTENDED IN {database} LIKE '*'").drop(
            "namespace"
        )
    except Exception:
        # SHOW TABLE EXTENDED fails if any table cannot be described, so fall back to a plain listing.
        return (
            spark.sql(f"SHOW TABLES IN {database}")
            .drop("namespace")
            .withColumn("information", lit(None))
        )


def describe_table(spark: SparkSession, full_name: str) -> dict:
    """Return a table's format, location and partition columns. Raise ``ValueError`` for views, which lack storage."""
    rows = spark.sql(f"DESCRIBE EXTENDED {sql_name(full_name)}").collect()
    details = _parse_section(rows, "# Detailed Table Information")
    if "Location" not in details:
        raise ValueError(
            f"{full_name} is a {details.get('Type', 'view').lower()} and has no storage"
        )
    return {
        "table_format": details["Provider"].lower(),
        "table_location": details["Location"],
        "partition_columns": [
            name
            for name in _parse_section(rows, "# Partition Information")
            if name != "# col_name"
        ],
    }


def has_catalog_partitions(table_details: dict) -> bool:
    """Return whether the catalog tracks the table's partitions. Lake tables track theirs in the commit log."""
    return (
        bool(table_details["partition_columns"])
        and table_details["table_format"] != LAKE_FORMAT
    )


def list_partitions(
    spark: SparkSession, full_name: str, workers: int = WORKERS
) -> DataFrame:
    """Return each partition's ``folder`` name, SQL partition ``spec`` and storage ``location``."""

    def describe_partition(partition: Row) -> Iterable[dict]:
        levels = (
            map(unquote, level.split("=", 1)) for level in partition[0].split("/")
        )
        spec = ", ".join(
            f"{quoted_name(column)} = {quote_sql_string(value)}"
            for column, value in levels
        )
        rows = spark.sql(
            f"DESCRIBE EXTENDED {sql_name(full_name)} PARTITION ({spec})"
        ).collect()
        location = _parse_section(rows, "# Detailed Partition Information")["Location"]
        return [{"folder": partition[0], "spec": spec, "location": location}]

    partitions_df = spark.sql(f"SHOW PARTITIONS {sql_name(full_name)}")
    return fetch_for_each(
        partitions_df,
        describe_partition,
        "folder string, spec string, location string",
        workers,
    )


def _parse_section(rows: list[Row], heading: str) -> dict[str, str]:
    """Parse the key-value pairs in ``DESCRIBE`` output between ``heading`` and the next blank row."""
    remaining_rows = itertools.dropwhile(lambda row: row.col_name != heading, rows)
    section_rows = list(itertools.takewhile(lambda row: row.col_name, remaining_rows))
    return {row.col_name: row.data_type for row in section_rows[1:]}


def describe_tables(listing_df: DataFrame, workers: int = WORKERS) -> DataFrame:
    """Enrich the output of ``list_tables`` with the ``describe_table`` fields, or ``detail_error`` on failure.

    A table is queried individually only if its ``information`` has no location.
    """
    spark = listing_df.sparkSession

    def fetch_details(table: Row) -> Iterable[dict]:
        try:
            details = describe_table(spark, table.full_name) if table.full_name else {}
        except Exception as error:
            details = {"detail_error": format_error(error)}
        return [table.asDict() | details]

    def extract_field(name: str) -> Column:
        return regexp_extract(
            substring_index("information", "\nSchema: ", 1),
            rf"(?s).*\n{name}: ([^\n]*)",
            1,
        )

    quoted_names = regexp_extract_all(
        extract_field("Partition Columns"), lit("`((?:[^`]|``)*)`")
    )
    detail_columns = {
        "table_format": lower(extract_field("Provider")),
        "table_location": extract_field("Location"),
        "partition_columns": transform(
            quoted_names, lambda name: replace(name, lit("``"), lit("`"))
        ),
        "detail_error": lit(None),
    }
    listing_df = listing_df.to(StructType.fromDDL(LISTING_SCHEMA))
    has_details = (
        (extract_field("Location") != "") & (extract_field("Type") != "VIEW")
    ).eqNullSafe(True)
    fetched_df = fetch_for_each(
        listing_df.filter(~has_details),
        fetch_details,
        f"{LISTING_SCHEMA}, {DETAIL_SCHEMA}",
        workers,
    )
    return (
        listing_df.filter(has_details)
        .withColumns(detail_columns)
        .unionByName(fetched_df)
        .drop("information")
    )


def crawl_catalog(databases_df: DataFrame, workers: int = WORKERS) -> DataFrame:
    """List and describe all tables and views in the given databases."""
    return describe_tables(list_tables(databases_df, workers), workers)


def sql_name(full_name: str) -> str:
    """Quote ``database.table`` or a bare database name as a SQL identifier."""
    return quoted_name(*full_name.split(".", 1))


def quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
