"""Copy placement planning: target locations, folder overlaps, capacity and worker load balancing."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract,
    when,
)

from lakeferry.functions import locations
from lakeferry.functions.naming import is_eligible, is_lake_format, is_permanent
from lakeferry.functions.statements import copy_statement
from lakeferry.functions.values import sum_or_zero
from lakeferry.operators.attempts import made_copy
from lakeferry.operators.commit_log import compute_table_sizes
from lakeferry.operators.skew import salted_join
from lakeferry.operators.storage_checks import (
    find_enclosing_locations,
    assign_objects_to_tables,
)
from lakeferry.operators.timelines import with_row_number
from lakeferry.workspace import materialize

# Each table in a hot folder fans out to one row per overlapping table, so salting starts at a much lower threshold.
HOT_FOLDER_TABLE_THRESHOLD = 64


def map_locations(
    databases: DataFrame, tables: DataFrame, target_container: str
) -> DataFrame:
    """Return the components, target and copy statement for each table and database location; null if unmappable."""
    objects = tables.filter(is_permanent()).select(
        lit("table").alias("kind"),
        col("full_name").alias("object_name"),
        col("table_location").alias("location"),
        is_lake_format("table_format").alias("is_copied"),
    )
    objects = objects.union(
        databases.select(lit("database"), "db_name", "db_location", lit(False))
    )
    return objects.withColumn(
        "target_location", locations.target_location("location", target_container)
    ).select(
        "kind",
        "object_name",
        locations.extract_container("location").alias("container"),
        locations.extract_account("location").alias("account"),
        locations.extract_path("location").alias("rest_path"),
        "target_location",
        when(col("is_copied"), copy_statement("location", "target_location")).alias(
            "copy_statement"
        ),
    )


def _get_table_folders(tables: DataFrame) -> DataFrame:
    folder = locations.strip_trailing_slashes("table_location")
    return tables.filter(is_permanent() & (folder != "")).select(
        "full_name", folder.alias("folder")
    )


def _find_enclosing_folders(table_folders: DataFrame) -> DataFrame:
    """Pair each table folder with itself and with every ancestor table folder, as ``outer_folder``."""
    folders = table_folders.select("folder").distinct()
    enclosing_folders = find_enclosing_locations(
        folders, folders.toDF("table_location")
    )
    return enclosing_folders.withColumnRenamed("table_location", "outer_folder")


def find_overlapping_tables(tables: DataFrame) -> DataFrame:
    """Return every pair of tables whose folders are identical or nested.

    Overlaps are computed on distinct folders, and table names are joined last. The result still lists every pair;
    when many tables share a folder, ``find_overlap_groups`` gives the same information in one row per table.
    """
    table_folders = _get_table_folders(tables)
    inner_tables = salted_join(
        table_folders.toDF("inner_name", "folder"),
        _find_enclosing_folders(table_folders),
        ["folder"],
    )
    outer_tables = table_folders.toDF("outer_name", "outer_folder")
    is_same_folder = col("folder") == col("outer_folder")
    return (
        salted_join(
            inner_tables,
            outer_tables,
            ["outer_folder"],
            min_slice_rows=HOT_FOLDER_TABLE_THRESHOLD,
        )
        .filter(~is_same_folder | (col("outer_name") < col("inner_name")))
        .select(
            "outer_name",
            "inner_name",
            when(is_same_folder, "same").otherwise("nested").alias("relation"),
            locations.relative_path("folder", "outer_folder").alias("sub_path"),
        )
    )


def find_overlap_groups(tables: DataFrame) -> DataFrame:
    """Return each table that overlaps another, with its outermost enclosing table folder."""
    table_folders = _get_table_folders(tables)
    roots = (
        _find_enclosing_folders(table_folders)
        .groupBy("folder")
        .agg(F.min("outer_folder").alias("root_folder"))
    )
    tables_with_roots = materialize(salted_join(table_folders, roots, ["folder"]))
    shared_roots = (
        tables_with_roots.groupBy("root_folder")
        .agg(count("*").alias("group_tables"))
        .filter("group_tables > 1")
    )
    return salted_join(tables_with_roots, shared_roots, ["root_folder"]).select(
        "full_name",
        "root_folder",
        locations.relative_path("folder", "root_folder").alias("sub_path"),
        "group_tables",
    )


def compute_target_capacity(
    tables: DataFrame, commit_log: DataFrame, listing: DataFrame, target_container: str
) -> DataFrame:
    """Per storage host, what its lake tables need in the target container and what that holds already."""
    is_source = (
        is_permanent()
        & is_lake_format("table_format")
        & locations.is_mappable("table_location")
    )
    required_capacity = (
        tables.filter(is_source)
        .select("table_location")
        .distinct()
        .join(compute_table_sizes(commit_log), "table_location", "left")
        .groupBy(locations.extract_host("table_location").alias("host"))
        .agg(
            count_distinct(locations.extract_container("table_location")).alias(
                "containers"
            ),
            count("*").alias("locations"),
            sum_or_zero("live_files").alias("live_files"),
            sum_or_zero("live_bytes").alias("live_bytes"),
        )
    )
    prefix = f"{locations.SCHEME}{target_container}@"
    used_capacity = (
        listing.filter(col("object_path").startswith(prefix))
        .groupBy(
            regexp_extract("object_path", rf"\A{re.escape(prefix)}([^/]*)/", 1).alias(
                "host"
            )
        )
        .agg(
            count("*").alias("target_objects"),
            F.sum("size_bytes").alias("target_bytes"),
        )
    )
    return required_capacity.join(used_capacity, "host", "left").fillna(0)


def classify_target_occupancy(
    tables: DataFrame, outcomes: DataFrame, listing: DataFrame, target_container: str
) -> DataFrame:
    """Classify the existing data that a copy would overwrite at each eligible lake table's target location.

    ``occupant`` is 'catalog_table' if a table is registered there, 'nothing' if it is empty, 'earlier_copy' for a
    previous copy, 'failed_copy' for leftovers of a failed one, or 'foreign_objects' if no attempt is recorded.
    """
    target = locations.target_location("table_location", target_container)
    planned_targets = tables.filter(
        is_eligible() & is_lake_format("table_format") & target.isNotNull()
    ).select("full_name", target.alias("table_location"))
    objects = assign_objects_to_tables(
        listing.select("object_path", "size_bytes"),
        planned_targets.select("table_location"),
    )
    attempts = outcomes.select(
        col("target_location").alias("table_location"), made_copy().alias("was_copied")
    )
    catalog_locations = tables.filter(is_permanent()).select(
        "table_location", lit(True).alias("is_read")
    )
    location_stats = (
        objects.select("table_location", "size_bytes")
        .unionByName(attempts, allowMissingColumns=True)
        .unionByName(catalog_locations, allowMissingColumns=True)
        .groupBy("table_location")
        .agg(
            count("size_bytes").alias("objects"),
            sum_or_zero("size_bytes").alias("total_bytes"),
            bool_or("was_copied").alias("was_copied"),
            bool_or("is_read").alias("is_read"),
        )
    )
    occupant = (
        when(col("is_read"), "catalog_table")
        .when(col("objects") == 0, "nothing")
        .when(col("was_copied"), "earlier_copy")
        .when(~col("was_copied"), "failed_copy")
        .otherwise("foreign_objects")
    )
    return (
        salted_join(planned_targets, location_stats, ["table_location"], "left")
        .fillna(0)
        .withColumnRenamed("table_location", "target_location")
        .select(
            "full_name",
            "target_location",
            occupant.alias("occupant"),
            "objects",
            "total_bytes",
        )
    )


def balance_workers(
    tables: DataFrame, commit_log: DataFrame, num_workers: int
) -> DataFrame:
    """Assign each database's lake tables to workers, largest first, in snake order (1..n, n..1, ...).

    Each round gives every worker one table no larger than any from the previous round, so two workers' loads
    never differ by more than the size of the database's largest table.
    """
    sizes = compute_table_sizes(
        commit_log.withColumn("size_bytes", greatest("size_bytes", lit(0)))
    )
    tables_with_sizes = salted_join(
        tables.filter(is_permanent() & isnotnull("table_location")).select(
            "full_name", "db_name", "table_location"
        ),
        sizes.select("table_location", "live_bytes"),
        ["table_location"],
    )
    ranked = with_row_number(
        tables_with_sizes.drop("table_location"),
        ["db_name"],
        [desc("live_bytes"), "full_name"],
    )
    cycle_offset = (col("position") - 1) % (2 * num_workers)
    worker = least(cycle_offset + 1, 2 * num_workers - cycle_offset).cast("int")
    return ranked.select("full_name", "db_name", "live_bytes", worker.alias("worker"))
