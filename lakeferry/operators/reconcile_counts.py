"""Metadata-only reconciliation of copies, using recorded row counts, commit log sizes and file listings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from lakeferry.functions.values import parse_count, time_bucket
from lakeferry.operators.attempts import (
    deduplicate_attempts,
    get_latest_copies,
    made_copy,
    succeeded,
)
from lakeferry.operators.commit_log import (
    filter_file_entries,
    is_add,
    compute_size_changes,
)
from lakeferry.operators.reconcile_content import PAIR
from lakeferry.operators.skew import salted_join
from lakeferry.operators.storage_checks import assign_objects_to_tables
from lakeferry.operators.timelines import with_totals_as_of
from lakeferry.workspace import materialize

DAY = timedelta(days=1)

# In a fan-out join, this many rows for one key are enough to justify a separate task.
FANOUT_ROWS_PER_SALT_BUCKET = 100


def compare_recorded_counts(outcomes: DataFrame) -> DataFrame:
    """Compare the source and target row counts recorded by each successful attempt."""
    difference = col("target_count") - col("source_count")
    verdict = (
        when(~col("made_copy"), "not_copied")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    attempts = deduplicate_attempts(
        outcomes.filter(succeeded()),
        "full_name",
        "run_time",
        parse_count("source_count").alias("source_count"),
        parse_count("target_count").alias("target_count"),
        made_copy().alias("made_copy"),
    )
    return attempts.withColumns({"difference": difference, "verdict": verdict}).drop(
        "made_copy"
    )


def compare_with_logged_sizes(outcomes: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Compare target row counts with the commit log to distinguish data loss from concurrent writes.

    A target count is ``explained`` if it equals the source's row count when the copy started or finished.
    """
    attempts = deduplicate_attempts(
        outcomes.filter(made_copy() & isnotnull("finished_at")),
        "full_name",
        "source_location",
        "started_at",
        "finished_at",
        parse_count("target_count").alias("target_count"),
    )
    commits = commit_log.select(
        col("table_location").alias("source_location"),
        "commit_version",
        col("committed_at").alias("at"),
    ).distinct()
    attempts_with_totals = with_totals_as_of(
        attempts,
        compute_size_changes(commit_log).unionByName(
            commits.withColumn("commits", lit(1)), allowMissingColumns=True
        ),
        "source_location",
        {"start": "started_at", "finish": "finished_at"},
        sums=["records", "commits"],
    )
    raw_commit_count = greatest(col("finish.commits") - col("start.commits"), lit(0))
    target_count = col("target_count")
    return attempts_with_totals.join(
        _count_duplicate_commits(attempts, commits), "attempt_id", "left"
    ).select(
        "attempt_id",
        "full_name",
        "target_count",
        col("start.records").alias("rows_at_start"),
        col("finish.records").alias("rows_at_finish"),
        (raw_commit_count - coalesce("seen_again", lit(0))).alias("commits_during"),
        (
            target_count.eqNullSafe(col("start.records"))
            | target_count.eqNullSafe(col("finish.records"))
        ).alias("explained"),
    )


def _count_duplicate_commits(attempts: DataFrame, commits: DataFrame) -> DataFrame:
    """Count how often a commit version reappears with a later timestamp within each attempt's time range.

    All entries of a version normally share one timestamp, in which case the join is empty.
    """
    version_window = Window.partitionBy("source_location", "commit_version").orderBy(
        "at"
    )
    duplicates = (
        commits.withColumn("earlier", lag("at").over(version_window))
        .filter(isnotnull("earlier"))
        .withColumn("day", time_bucket("at", DAY))
    )
    day_buckets = sequence(
        time_bucket("started_at", DAY), time_bucket("finished_at", DAY)
    )
    attempt_days = attempts.filter(col("started_at") < col("finished_at")).withColumn(
        "day", explode(day_buckets)
    )
    return (
        salted_join(
            materialize(duplicates),
            attempt_days,
            ["source_location", "day"],
            min_slice_rows=FANOUT_ROWS_PER_SALT_BUCKET,
        )
        .filter(
            (col("earlier") > col("started_at")) & (col("at") <= col("finished_at"))
        )
        .groupBy("attempt_id")
        .agg(count("*").alias("seen_again"))
    )


def compare_files(
    outcomes: DataFrame, commit_log: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the files that differ between each table's latest copy and its source snapshot at the copy's start.

    Tables whose copies have the same source, target and last commit share a single comparison.
    """
    commits = commit_log.select(
        col("table_location").alias("source_location"), col("committed_at").alias("at")
    )
    tables = with_totals_as_of(
        get_latest_copies(outcomes, *PAIR, "started_at"),
        commits.withColumn("last_commit", col("at")),
        "source_location",
        {"start": "started_at"},
        maxima=["last_commit"],
    )
    tables = materialize(
        tables.select("full_name", struct(*PAIR, "start.last_commit").alias("copy"))
    )
    copies = tables.select("copy", "copy.*").distinct()
    file_entries = filter_file_entries(commit_log).select(
        col("table_location").alias("source_location"),
        "file_path",
        "commit_version",
        "committed_at",
        "entry_type",
        "size_bytes",
    )
    snapshot_entries = salted_join(
        file_entries, copies.drop("target_location"), ["source_location"]
    ).filter(col("committed_at") <= col("last_commit"))
    targets = copies.select("copy", col("target_location").alias("table_location"))
    objects = assign_objects_to_tables(
        listing.select("object_path", "size_bytes"), targets.select("table_location")
    )
    target_files = salted_join(
        materialize(objects.drop("object_path")), targets, ["table_location"]
    )
    file_comparison = (
        snapshot_entries.unionByName(
            target_files.withColumnRenamed("size_bytes", "found_bytes"),
            allowMissingColumns=True,
        )
        .groupBy("copy", "file_path")
        .agg(
            coalesce(max_by(is_add(), "commit_version"), lit(False)).alias("expected"),
            max_by(when(is_add(), col("size_bytes")), "commit_version").alias(
                "expected_bytes"
            ),
            F.max("found_bytes").alias("found_bytes"),
        )
    )
    mismatch_type = (
        when(col("expected") & isnull("found_bytes"), "absent")
        .when(~col("expected") & isnotnull("found_bytes"), "extra")
        .when(col("expected_bytes") != col("found_bytes"), "size_differs")
    )
    mismatches = materialize(
        file_comparison.withColumn("finding", mismatch_type).filter(
            isnotnull("finding")
        )
    )
    table_mismatches = salted_join(mismatches, tables, ["copy"])
    return table_mismatches.select(
        "full_name", "file_path", "finding", "expected_bytes", "found_bytes"
    )
