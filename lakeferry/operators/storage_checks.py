"""Reconcile the storage listing with the commit log: missing files, orphan files and storage usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    instr,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    percentile_approx,
    regexp_extract,
    when,
)

from lakeferry.functions import locations
from lakeferry.functions.values import sum_or_zero
from lakeferry.operators.commit_log import (
    FILE_KEY,
    filter_file_entries,
    get_file_states,
    is_add,
    get_live_files,
)
from lakeferry.operators.skew import salted_join
from lakeferry.operators.timelines import with_running_aggregates
from lakeferry.workspace import materialize

VERSIONS_PER_BLOCK = 4096
SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
QUANTILE_ACCURACY = 1000


def find_enclosing_locations(
    folders: DataFrame, table_locations: DataFrame
) -> DataFrame:
    """Match each distinct ``folder`` to every distinct ``table_location`` that equals or contains it.

    Exploding each folder into its few ancestors turns a prefix search into an equi-join.
    """
    ancestors = folders.select(
        "folder", explode(locations.path_prefixes("folder")).alias("table_location")
    )
    return salted_join(ancestors, table_locations, ["table_location"])


def assign_objects_to_tables(
    listing: DataFrame, table_locations: DataFrame
) -> DataFrame:
    """Return the objects under any ``table_location``, each with its innermost location and relative path.

    The location is resolved once per folder rather than per object.
    """
    objects = listing.withColumn("folder", locations.parent_folder("object_path"))
    # A folder's enclosing locations are prefixes of one another, so max() returns the longest.
    folder_locations = (
        find_enclosing_locations(
            materialize(objects.select("folder").distinct()), table_locations.distinct()
        )
        .groupBy("folder")
        .agg(F.max("table_location").alias("table_location"))
    )
    return salted_join(objects, folder_locations, ["folder"]).select(
        "table_location",
        locations.relative_path("object_path", "table_location").alias("file_path"),
        *listing.columns,
    )


def check_live_files(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Check each live file against storage and set ``problem`` to 'missing', 'size_differs' or null."""
    stored_sizes = listing.select(
        "object_path", col("size_bytes").alias("stored_bytes")
    )
    problem = when(isnull("stored_bytes"), "missing").when(
        col("stored_bytes") != col("size_bytes"), "size_differs"
    )
    return (
        get_live_files(log)
        .withColumn("object_path", locations.child_path(*FILE_KEY))
        .join(stored_sizes, "object_path", "left")
        .select(
            *FILE_KEY,
            problem.alias("problem"),
            col("size_bytes").alias("logged_bytes"),
            "stored_bytes",
            "num_records",
        )
    )


def repair_manifest(checked_files: DataFrame) -> DataFrame:
    """Filter the output of ``check_live_files`` to the files that still exist in storage."""
    return checked_files.filter(isnotnull("stored_bytes")).drop("problem")


def find_orphan_files(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the non-hidden objects in table folders that are not live and so are not copied."""
    visible = assign_objects_to_tables(listing, log.select("table_location")).filter(
        ~locations.is_hidden("file_path")
    )
    reason = when(isnull("is_live"), "never_logged").when(~col("is_live"), "removed")
    return (
        visible.join(
            get_file_states(log).select(*FILE_KEY, "is_live"), FILE_KEY, "left"
        )
        .select(
            "object_path",
            "table_location",
            reason.alias("reason"),
            "size_bytes",
            "modified_at",
        )
        .filter(isnotnull("reason"))
    )


def find_intact_versions(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each location's latest version with no missing files, and the number of such versions.

    Avoids building a file list per version. Each missing file contributes +1 when it becomes live and -1
    when it is removed; a version is intact if the running total is zero.
    """
    live_flag = is_add().cast("int")
    file_window = Window.partitionBy(*FILE_KEY).orderBy("commit_version")
    missing_file_deltas = (
        filter_file_entries(log)
        .select(*FILE_KEY, "commit_version", "entry_type")
        .distinct()
        .join(listing, locations.child_path(*FILE_KEY) == col("object_path"), "left")
        .filter(isnull("object_path"))
        .select(
            "table_location",
            "commit_version",
            (live_flag - lag(live_flag, 1, 0).over(file_window)).alias("lost"),
        )
    )
    versions = (
        log.select("table_location", "commit_version")
        .unionByName(missing_file_deltas, allowMissingColumns=True)
        .groupBy("table_location", "commit_version")
        .agg(sum_or_zero("lost").alias("lost"))
    )
    block_id = floor(col("commit_version") / VERSIONS_PER_BLOCK)
    is_intact = col("lost") == 0
    return (
        with_running_aggregates(
            versions, ["table_location"], ["commit_version"], block_id, sums=["lost"]
        )
        .groupBy("table_location")
        .agg(
            F.max("commit_version").alias("latest_version"),
            F.max(when(is_intact, col("commit_version"))).alias("intact_version"),
            count_if(is_intact).alias("intact_versions"),
        )
    )


def compute_folder_totals(listing: DataFrame) -> DataFrame:
    """Compute recursive object counts and byte totals for every folder, from the container root down.

    Objects are pre-aggregated by parent folder, so only one row per folder is exploded into its ancestors.
    """
    direct_totals = listing.groupBy(
        locations.parent_folder("object_path").alias("own_folder")
    ).agg(
        count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    separator_pos = instr(concat("own_folder", lit("/")), "://")
    is_past_scheme = (separator_pos == 0) | (length("folder") >= separator_pos + 2)
    return (
        direct_totals.withColumn(
            "folder", explode(locations.path_prefixes("own_folder"))
        )
        .filter(is_past_scheme)
        .groupBy("folder")
        .agg(
            F.sum("objects").alias("objects"),
            sum_or_zero(when(col("folder") == col("own_folder"), col("objects"))).alias(
                "direct_objects"
            ),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def estimate_file_size_quantiles(listing: DataFrame) -> DataFrame:
    """Return exact totals and approximate ``SIZE_QUANTILES`` per container, with at most 0.1% rank error."""
    container_root = regexp_extract("object_path", rf"\A{locations.SCHEME}[^/]*", 0)
    quantiles = percentile_approx(
        "size_bytes", list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return listing.groupBy(container_root.alias("container_root")).agg(
        count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        *(quantiles[index].alias(name) for index, name in enumerate(SIZE_QUANTILES)),
    )
