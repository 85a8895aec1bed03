"""Apply or roll back a cutover in the session catalog. Only metadata changes; no files are modified."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from lakeferry.functions.locations import child_path
from lakeferry.operators.cutover import in_script_order
from lakeferry.sources.catalog import (
    describe_table,
    has_catalog_partitions,
    list_partitions,
    sql_name,
    quote_sql_string,
)
from lakeferry.sources.requests import (
    WORKERS,
    format_error,
    fetch_for_each,
    run_concurrently,
)
from lakeferry.sources.storage import Storage

RESULT_SCHEMA = "kind string, object_name string, location string, statements int, applied boolean, error_reason string"

# Table properties that flag an in-progress cutover and record pre-cutover partition locations.
SWITCHING_PROPERTY = "lakeferry.switching"
FORMER_LOCATION_PREFIX = "lakeferry.former"


def apply_cutover(
    location_changes: DataFrame,
    location_column: str = "new_location",
    *,
    dry_run: bool = True,
    workers: int = WORKERS,
) -> DataFrame:
    """Set the location of each object (``kind``, ``object_name``) in ``location_changes`` and return the results.

    A dry run (the default) looks up the objects and counts the ``statements`` without executing them. Errors are
    recorded per object and do not stop the others. The operation is idempotent: reapplying the same changes
    completes an interrupted cutover and is otherwise a no-op.
    """
    spark = location_changes.sparkSession
    execute = (lambda statement: None) if dry_run else spark.sql

    def apply_change(change: Row) -> Iterable[dict]:
        try:
            steps = generate_switch_steps(
                spark, change.kind, change.object_name, change.location
            )
            statement_count = sum(
                1
                for step in steps
                for _ in run_concurrently(spark, execute, step, workers)
            )
            result = {"statements": statement_count, "applied": not dry_run}
        except Exception as error:
            result = {"applied": False, "error_reason": format_error(error)}
        return [change.asDict() | result]

    ordered_changes = in_script_order(
        location_changes.select(
            "kind", "object_name", col(location_column).alias("location")
        )
    )
    return fetch_for_each(ordered_changes, apply_change, RESULT_SCHEMA, workers)


def generate_switch_steps(
    spark: SparkSession, kind: str, name: str, location: str | None
) -> Iterator[Iterable[str]]:
    """Yield the DDL to repoint one object as sequential steps. Statements within a step may run in any order."""
    if not location:
        raise ValueError(f"{name} has no location to switch to")
    if kind != "table":
        spark.sql(f"DESCRIBE DATABASE {sql_name(name)}")
        yield [
            f"ALTER DATABASE {sql_name(name)} SET LOCATION {quote_sql_string(location)}"
        ]
        return

    table = describe_table(spark, name)
    storage = Storage(spark, location)
    if not storage.exists(location):
        raise FileNotFoundError(
            f"{name} would be left without rows, as there is nothing at {location}"
        )
    if has_catalog_partitions(table):
        yield from _generate_partitioned_steps(
            spark, name, table["table_location"], storage.qualified(location)
        )
    else:
        yield [
            f"ALTER TABLE {sql_name(name)} SET LOCATION {quote_sql_string(location)}"
        ]


def _generate_partitioned_steps(
    spark: SparkSession, name: str, old_location: str, new_location: str
) -> Iterator[Iterable[str]]:
    """Yield the steps to repoint a table and its partitions, and to add partitions found only at ``new_location``.

    The catalog stores a location per partition. Custom partition locations are saved in the table properties and
    restored if the table is rolled back to its previous folder, in which case no partitions are added. A partition
    whose target folder does not exist keeps its current location and rows.
    """
    alter_table, old_location = f"ALTER TABLE {sql_name(name)}", Storage(
        spark, old_location
    ).qualified(old_location)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {sql_name(name)}").collect())
    if old_location == new_location and SWITCHING_PROPERTY not in properties:
        return
    partitions = list_partitions(spark, name)
    if SWITCHING_PROPERTY not in properties:
        if stale_keys := [
            quote_sql_string(key)
            for key in properties
            if key.startswith(_former_location_property(old_location))
        ]:
            yield [f"{alter_table} UNSET TBLPROPERTIES ({', '.join(stale_keys)})"]
        custom_partitions = partitions.filter(
            col("location") != child_path(lit(old_location), "folder")
        ).toLocalIterator()
        new_properties = {
            SWITCHING_PROPERTY: new_location,
            _former_location_property(old_location): old_location,
        } | {
            _former_location_property(
                old_location, partition.folder
            ): partition.location
            for partition in custom_partitions
        }
        # Hex-encode the values because Spark redacts properties containing words such as 'token' or 'url'.
        assignments = ", ".join(
            f"'{key}' = '{location.encode().hex()}'"
            for key, location in new_properties.items()
        )
        yield [f"{alter_table} SET TBLPROPERTIES ({assignments})"]

    def generate_partition_statements() -> Iterator[str]:
        for partition in partitions.toLocalIterator():
            target_path = (
                bytes.fromhex(
                    properties.get(
                        _former_location_property(new_location, partition.folder), ""
                    )
                ).decode()
                or f"{new_location}/{partition.folder}"
            )
            if Storage(spark, target_path).exists(target_path):
                yield f"{alter_table} PARTITION ({partition.spec}) SET LOCATION {quote_sql_string(target_path)}"

    yield [f"{alter_table} SET LOCATION {quote_sql_string(new_location)}"]
    if _former_location_property(new_location) not in properties:
        yield [f"{alter_table} RECOVER PARTITIONS"]
    yield generate_partition_statements()
    yield [f"{alter_table} UNSET TBLPROPERTIES ('{SWITCHING_PROPERTY}')"]


def _former_location_property(table_location: str, *partition_folder: str) -> str:
    """Return the property key for a previous table location, or for one of the table's partitions at that location."""
    digests = (
        hashlib.sha256(path.encode()).hexdigest()[:16]
        for path in (table_location, *partition_folder)
    )
    return ".".join([FORMER_LOCATION_PREFIX, *digests])
