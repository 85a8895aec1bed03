"""Helpers for querying the outcome feed. An attempt is a distinct row; rows sharing an ``attempt_id`` are identical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from lakeferry.functions.naming import CLONED, UNCLONED
from lakeferry.functions.values import ColumnOrName


def attempt_order() -> Column:
    """Return the sort key that orders attempts chronologically, regardless of arrival order."""
    return struct("run_time", "attempt_id")


def succeeded() -> Column:
    return col("status") == CLONED


def failed() -> Column:
    return col("status") == UNCLONED


def made_copy() -> Column:
    """Match attempts that produced a copy. Tables in other formats are also reported as cloned, but have no target."""
    return succeeded() & (coalesce("target_location", lit("")) != "")


def latest_value(value: ColumnOrName, among: Column | None = None) -> Column:
    """Return an aggregate that takes ``value`` from the group's latest attempt, optionally filtered by ``among``."""
    return max_by(
        value, attempt_order() if among is None else when(among, attempt_order())
    )


def deduplicate_attempts(outcomes: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per attempt, projecting to ``attempt_id`` and ``columns`` before the shuffle."""
    return outcomes.select("attempt_id", *columns).distinct()


def get_latest_copies(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Return ``full_name`` and ``columns`` from each table's latest attempt that produced a copy."""
    return (
        outcomes.filter(made_copy())
        .groupBy("full_name")
        .agg(*(latest_value(name).alias(name) for name in columns))
    )
