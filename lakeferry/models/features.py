"""Point-in-time table features, computed as of the start of each copy attempt to prevent data leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lakeferry.functions.locations import extract_host
from lakeferry.operators.attempts import deduplicate_attempts, failed, made_copy
from lakeferry.operators.commit_log import compute_size_changes
from lakeferry.operators.timelines import with_totals_as_of
from lakeferry.workspace import materialize

# Below roughly this many bytes, fixed overhead dominates the cost of a copy.
BYTES_UNIT = 100_000_000

# Smoothing prior: a table with no history is assumed to have this many attempts at this failure rate.
PRIOR_ATTEMPTS = 2
PRIOR_FAILURE_RATE = 0.15


def with_features(
    attempts: DataFrame, outcomes: DataFrame, log: DataFrame
) -> DataFrame:
    """Add features to distinct past or planned attempts, using the log and outcomes as of ``started_at``.

    ``attempts`` must contain ``full_name``, ``source_location``, ``target_location`` and ``started_at``. A repeat
    copy transfers only data added since the previous copy, so both total and incremental sizes are included.
    """
    with_history = materialize(
        with_totals_as_of(
            attempts,
            _get_finished_attempts(outcomes),
            "full_name",
            {"past": "started_at"},
            sums=["tries", "failures"],
            maxima=["last_try", "last_copy"],
        )
    )
    is_incremental = col("past.last_copy.target_location").eqNullSafe(
        col("target_location")
    )
    previous_start = when(is_incremental, col("past.last_copy.started_at")).otherwise(
        col("started_at")
    )
    size_changes = compute_size_changes(log).withColumns(
        {f"added_{name}": greatest(name, lit(0)) for name in ("files", "bytes")}
    )
    with_sizes = with_totals_as_of(
        with_history,
        size_changes,
        "source_location",
        {"now": "started_at", "previous": previous_start},
        sums=["files", "bytes", "added_files", "added_bytes"],
    )

    def get_transfer_size(measure: str) -> Column:
        added = col(f"now.added_{measure}") - col(f"previous.added_{measure}")
        return least(when(is_incremental, added), f"now.{measure}")

    smoothed_failures = col("past.failures") + PRIOR_ATTEMPTS * PRIOR_FAILURE_RATE
    return with_sizes.select(
        *attempts.columns,
        coalesce(extract_host("source_location"), lit("")).alias("host"),
        _clipped_log1p(col("now.files")).alias("log_files"),
        _clipped_log1p(col("now.bytes") / BYTES_UNIT).alias("log_bytes"),
        _clipped_log1p(get_transfer_size("files")).alias("log_new_files"),
        _clipped_log1p(get_transfer_size("bytes") / BYTES_UNIT).alias("log_new_bytes"),
        (~is_incremental).cast("double").alias("first_copy"),
        (smoothed_failures / (col("past.tries") + PRIOR_ATTEMPTS)).alias(
            "failure_rate"
        ),
        coalesce("past.last_try.failed", lit(False))
        .cast("double")
        .alias("failed_last_time"),
    )


def _get_finished_attempts(outcomes: DataFrame) -> DataFrame:
    # Prevent an attempt from leaking into its own history when its recorded finish is not after its start.
    known_at = greatest(
        "finished_at", timestamp_micros(unix_micros("started_at") + 1)
    ).alias("at")
    return deduplicate_attempts(
        outcomes.filter(isnotnull("finished_at")),
        "full_name",
        known_at,
        lit(1).alias("tries"),
        failed().cast("int").alias("failures"),
        struct(known_at, failed().alias("failed")).alias("last_try"),
        when(made_copy(), struct("started_at", "target_location")).alias("last_copy"),
    )


def _clipped_log1p(value: Column) -> Column:
    return log1p(greatest(value, lit(0)))
