"""Final migration step: check which source containers can be retired without data loss."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from lakeferry.functions.locations import extract_container, extract_host, is_mappable
from lakeferry.functions.naming import LOG_FOLDER, is_permanent
from lakeferry.functions.values import parse_count, sum_or_zero
from lakeferry.operators.attempts import latest_value, made_copy
from lakeferry.operators.commit_log import FILE_KEY, filter_file_entries
from lakeferry.operators.storage_checks import (
    find_enclosing_locations,
    assign_objects_to_tables,
)
from lakeferry.sources.lake import Lake
from lakeferry.workspace import materialize

# Maps each kind of retirement blocker to its count column in the report.
COUNT_COLUMNS_BY_KIND = {
    "table": "tables",
    "database": "databases",
    "log": "uncopied_tables",
    "object": "unaccounted_objects",
}


def check_container_retirement(
    lake: Lake, target_containers: Sequence[str]
) -> DataFrame:
    """Count the retirement blockers of each non-target container and set ``can_retire`` if there are none.

    Blockers are ``tables`` and ``databases`` that still reference the container after cutover, logged tables without
    an up-to-date copy, and objects that are not logged files or commit log files of a table with such a copy.
    Paths released by their owner do not need a copy.
    """
    logged = materialize(_get_logged_locations(lake.log, lake.outcomes))
    uncopied = logged.filter("NOT is_copied").select(
        lit("log").alias("kind"), col("table_location").alias("path")
    )
    uncopied = materialize(
        uncopied.unionByName(
            _find_uncopied_objects(lake, logged), allowMissingColumns=True
        )
    )
    released_paths = find_enclosing_locations(
        uncopied.select(col("path").alias("folder")).distinct(),
        lake.released.select(col("released_path").alias("table_location")).distinct(),
    )
    # Include all current and former paths so that containers without blockers also get a row.
    path_dfs = [
        catalog_after_cutover(lake).withColumnRenamed("location", "path"),
        uncopied.join(released_paths, col("path") == col("folder"), "left_anti"),
        _get_catalog_locations(lake).select(col("location").alias("path")),
        logged.select(col("table_location").alias("path")),
        lake.listing.select(col("object_path").alias("path")),
    ]
    return (
        functools.reduce(
            functools.partial(DataFrame.unionByName, allowMissingColumns=True), path_dfs
        )
        .filter(
            is_mappable("path") & ~extract_container("path").isin(*target_containers)
        )
        .groupBy(
            extract_host("path").alias("host"),
            extract_container("path").alias("container"),
        )
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in COUNT_COLUMNS_BY_KIND.items()
            ),
            sum_or_zero("size_bytes").alias("unaccounted_bytes"),
            (count("kind") == 0).alias("can_retire"),
        )
    )


def catalog_after_cutover(lake: Lake) -> DataFrame:
    """Return the ``location`` of each table and database after its last applied statement, or null if dropped."""
    applied = lake.statements.filter("applied").withColumnRenamed(
        "new_location", "location"
    )
    history = _get_catalog_locations(lake).unionByName(
        applied, allowMissingColumns=True
    )
    latest_location = max_by("location", struct("executed_at", "statement_id")).alias(
        "location"
    )
    return history.groupBy("kind", "object_name").agg(latest_location)


def _get_catalog_locations(lake: Lake) -> DataFrame:
    tables = lake.tables.filter(is_permanent()).select(
        lit("table"), "full_name", "table_location"
    )
    databases = lake.databases.select(lit("database"), "db_name", "db_location")
    return tables.union(databases).toDF("kind", "object_name", "location")


def _get_logged_locations(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Flag a location ``is_copied`` if its latest copy has matching row counts and started at or after its last commit."""
    counts_match = parse_count("source_count") == parse_count("target_count")
    copies = outcomes.filter(made_copy()).groupBy(
        col("source_location").alias("table_location")
    )
    latest_copies = copies.agg(
        latest_value(when(counts_match, col("started_at"))).alias("copied_at")
    )
    latest_commits = log.groupBy("table_location").agg(
        F.max("committed_at").alias("committed_at")
    )
    is_copied = (
        (col("copied_at") >= col("committed_at")).eqNullSafe(True).alias("is_copied")
    )
    return latest_commits.join(latest_copies, "table_location", "left").select(
        "table_location", is_copied
    )


def _find_uncopied_objects(lake: Lake, logged_locations: DataFrame) -> DataFrame:
    copied = logged_locations.filter("is_copied").select("table_location")
    files = (
        filter_file_entries(lake.log)
        .select(*FILE_KEY, lit(True).alias("is_logged"))
        .distinct()
    )
    table_objects = assign_objects_to_tables(
        lake.listing.select("object_path"), copied
    ).join(files, FILE_KEY, "left")
    accounted = table_objects.filter(
        col("is_logged") | col("file_path").startswith(f"{LOG_FOLDER}/")
    )
    unaccounted = lake.listing.join(accounted, "object_path", "left_anti")
    return unaccounted.select(
        lit("object").alias("kind"), col("object_path").alias("path"), "size_bytes"
    )
