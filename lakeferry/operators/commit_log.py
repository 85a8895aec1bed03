"""Derive source table state from the commit log without reading data files.

A file is live if its highest-version entry is an 'add', regardless of arrival order or commit timestamp.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from lakeferry.functions.naming import is_lake_format, is_permanent
from lakeferry.functions.values import sum_or_zero
from lakeferry.operators.attempts import get_latest_copies
from lakeferry.operators.timelines import with_totals_as_of

FILE_KEY = ["table_location", "file_path"]
END_OF_TIME = datetime(9999, 12, 30, tzinfo=UTC)


def is_add() -> Column:
    return col("entry_type") == "add"


def filter_file_entries(log: DataFrame) -> DataFrame:
    return log.filter(isnotnull("file_path"))


def _latest_entry_aggregates() -> list[Column]:
    """Return aggregates that select a file's latest entry. All are fixed-width, so Spark can use hash aggregation."""
    return [
        F.max("commit_version").alias("commit_version"),
        max_by(is_add(), "commit_version").alias("is_live"),
        max_by("size_bytes", "commit_version").alias("size_bytes"),
        max_by("num_records", "commit_version").alias("num_records"),
    ]


def get_file_states(log: DataFrame) -> DataFrame:
    """Return every logged file with the version, size, record count and ``is_live`` flag of its latest entry."""
    return filter_file_entries(log).groupBy(*FILE_KEY).agg(*_latest_entry_aggregates())


def get_live_files(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the files that are currently live, or were live at ``as_of`` if given."""
    entries = log if as_of is None else log.filter(col("committed_at") <= as_of)
    return get_file_states(entries).filter("is_live").drop("is_live")


def compute_table_sizes(log: DataFrame) -> DataFrame:
    """Compute each location's latest commit and live file, byte and record counts in one pass over the log."""
    files = log.groupBy(*FILE_KEY).agg(
        *_latest_entry_aggregates(), F.max("committed_at").alias("committed_at")
    )
    is_live = col("is_live") & isnotnull("file_path")
    return files.groupBy("table_location").agg(
        F.max("commit_version").alias("latest_version"),
        F.max("committed_at").alias("last_commit_at"),
        count_if(is_live).alias("live_files"),
        sum_or_zero(when(is_live, col("size_bytes"))).alias("live_bytes"),
        sum_or_zero(when(is_live, col("num_records"))).alias("live_records"),
        count_if(is_live & isnull("num_records")).alias("uncounted_files"),
    )


def reconcile_lake_tables(tables: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each location in the catalog or log by whether the two agree that it is a lake table."""
    registered = tables.filter(is_permanent() & isnotnull("table_location")).select(
        "table_location", is_lake_format("table_format").alias("declared")
    )
    locations = (
        registered.unionByName(
            log.select("table_location", "commit_version"), allowMissingColumns=True
        )
        .groupBy("table_location")
        .agg(
            count("declared").alias("catalog_entries"),
            bool_or("declared").alias("declared"),
            F.max("commit_version").alias("latest_version"),
        )
    )
    is_declared_lake = col("declared")
    has_log = isnotnull("latest_version")
    classification = (
        when(col("catalog_entries") == 0, "unregistered")
        .when(is_declared_lake & has_log, "lake_table")
        .when(is_declared_lake, "no_log")
        .when(has_log, "mislabeled")
        .otherwise("other_format")
    )
    return locations.select(
        "table_location",
        classification.alias("verdict"),
        "catalog_entries",
        "latest_version",
    )


def compute_size_changes(log: DataFrame) -> DataFrame:
    """Compute the change in a table's ``files``, ``bytes`` and ``records`` caused by each entry at commit time.

    Summing a location's changes up to a timestamp gives its size at that time, even if commit timestamps are
    out of version order. ``live_now`` and ``bytes_now`` hold the current state of the entry's file.
    """

    def zero_unless_add(value: Column) -> Column:
        return when(is_add(), coalesce(value, lit(0))).otherwise(0)

    measures = {
        "files": lit(1),
        "bytes": col("size_bytes"),
        "records": col("num_records"),
    }
    entries = filter_file_entries(log).select(
        *FILE_KEY,
        "committed_at",
        "commit_version",
        *(zero_unless_add(value).alias(name) for name, value in measures.items()),
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy(
        "committed_at", "commit_version"
    )

    def get_latest_entry(frame_end: int) -> Column:
        entry = struct("commit_version", *measures)
        return F.max(entry).over(
            file_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    states = entries.distinct().withColumns(
        {
            "before": get_latest_entry(-1),
            "after": get_latest_entry(0),
            "now": get_latest_entry(Window.unboundedFollowing),
        }
    )
    return states.select(
        col("table_location").alias("source_location"),
        col("committed_at").alias("at"),
        *(
            (col(f"after.{name}") - coalesce(f"before.{name}", lit(0))).alias(name)
            for name in measures
        ),
        (col("now.files") == 1).alias("live_now"),
        col("now.bytes").alias("bytes_now"),
    )


def compute_copy_lag(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the lag of each table's latest copy and how much an incremental copy would transfer and remove."""
    is_live = col("live_now")
    file_delta = col("files")
    changes = compute_size_changes(log).select(
        "source_location",
        "at",
        when(is_live, file_delta).alias("kept_files"),
        when(is_live, file_delta * col("bytes_now")).alias("kept_bytes"),
        when(~is_live, file_delta).alias("gone_files"),
        when(~is_live, col("bytes")).alias("gone_bytes"),
    )
    commits = log.groupBy(
        col("table_location").alias("source_location"), "commit_version"
    ).agg(F.max("committed_at").alias("at"), lit(1).alias("commits"))
    copies = with_totals_as_of(
        get_latest_copies(outcomes, "source_location", "started_at"),
        changes.unionByName(commits, allowMissingColumns=True),
        "source_location",
        {"copied": "started_at", "now": lit(END_OF_TIME)},
        sums=["kept_files", "kept_bytes", "gone_files", "gone_bytes", "commits"],
    )

    def get_delta_since_copy(measure: str) -> Column:
        return col(f"now.{measure}") - col(f"copied.{measure}")

    return copies.select(
        "full_name",
        col("now.kept_files").alias("source_files"),
        get_delta_since_copy("kept_files").alias("files_to_copy"),
        get_delta_since_copy("kept_bytes").alias("bytes_to_copy"),
        col("copied.gone_files").alias("files_to_remove"),
        col("copied.gone_bytes").alias("bytes_to_remove"),
        get_delta_since_copy("commits").alias("commits_behind"),
    )
