"""Migration of path-based tables that have no catalog entry."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeferry.operators.audits import AuditStore
from lakeferry.operators.table_copy import (
    OUTCOME_SCHEMA,
    SnapshotSource,
    copy_with_repair,
)
from lakeferry.plans.launch import Launch
from lakeferry.sources.requests import WORKERS, run_concurrently, materialize_results
from lakeferry.sources.versioned import VersionedTable


@dataclass(frozen=True)
class FolderCopy:
    """A table to copy. ``full_name`` (``database.table``) identifies it in the audit tables."""

    full_name: str
    source: SnapshotSource
    target: VersionedTable


def copy_folders(
    copies: Iterable[FolderCopy],
    launch: Launch,
    audits: AuditStore,
    workers: int = WORKERS,
) -> DataFrame:
    """Copy the tables concurrently, each with repair and one retry, then audit and return the outcomes."""

    def copy_table(copy: FolderCopy) -> dict:
        identifiers = {
            "db_name": copy.full_name.partition(".")[0],
            "full_name": copy.full_name,
        }
        outcome = copy_with_repair(copy.source, copy.target)
        return (
            identifiers
            | {"source_location": copy.source.location}
            | outcome.as_record()
        )

    outcomes = materialize_results(
        audits.spark,
        run_concurrently(audits.spark, copy_table, copies, workers),
        OUTCOME_SCHEMA,
    )
    launch.record(launch.stamp(outcomes), audits)
    return outcomes
