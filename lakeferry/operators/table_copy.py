"""Full copy of a table with any schema, with a single retry after a recoverable failure."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from lakeferry.functions.failure_rules import (
    CLEAR_TARGET,
    REPAIR_RULES,
    REPAIR_SOURCE,
    RepairRule,
)
from lakeferry.functions.naming import CLONED, DEFAULT_MAPPING_MODE, UNCLONED
from lakeferry.functions.values import quoted_name
from lakeferry.operators.skew import lookup_join
from lakeferry.sources.requests import format_error
from lakeferry.sources.storage import list_files, escape_glob
from lakeferry.sources.versioned import VersionedTable, WriteConflict, retry_on_conflict

# Matches the error Spark raises when a file is deleted between listing and reading.
MISSING_FILE_RULE = RepairRule("FAILED_READ_FILE.FILE_NOT_EXIST", REPAIR_SOURCE)

OUTCOME_SCHEMA = """
    db_name string, db_location string, full_name string, outcome string, status string, attempts int,
    remedy string, source_location string, target_location string, source_count bigint, target_count bigint,
    files_kept bigint, files_copied bigint, files_removed bigint, seconds double, error_reason string"""


class IncompatibleTarget(RuntimeError):
    """The target contains a copy written with a different column mapping mode."""


class CountMismatch(RuntimeError):
    """The number of rows written differs from the number of rows read."""


class MissingSourceFiles(RuntimeError):
    """Files in the source's saved file list no longer exist in storage."""


@dataclass(frozen=True)
class CopyResult:
    """Metrics of a successful copy. ``folder`` can be read as a regular table."""

    folder: str
    source_count: int
    target_count: int
    files_written: int
    seconds: float
    files_kept: int = 0
    files_removed: int = 0


def copy_table(
    df: DataFrame,
    target: VersionedTable,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    mapping_mode: str = DEFAULT_MAPPING_MODE,
) -> CopyResult:
    """Overwrite ``target`` with ``df`` and store the copy metrics in the new version's properties.

    The copy is a single scan with no shuffle, so a skewed partition value is written by as many tasks as read
    it. Source rows are counted during that scan and target rows from the file footers. The new version is
    published only if the counts match.
    """
    start_time = time.monotonic()
    base_version = target.current()
    stored_mode = base_version.properties.get("mapping_mode", mapping_mode)
    if stored_mode != mapping_mode:
        raise IncompatibleTarget(
            f"{target.folder} maps columns by '{stored_mode}', the source by '{mapping_mode}'"
        )

    observation = Observation()
    staged = target.stage(
        df.observe(observation, count("*").alias("rows")), partition_by, file_format
    )
    source_count = observation.get["rows"]
    target_count = target.read(staged).count()
    if source_count != target_count:
        raise CountMismatch(
            f"Read {source_count} rows, but found {target_count} in {target.folder}"
        )

    folder = target.path(staged.name)
    file_count = target.storage.count_files(folder)
    result = CopyResult(
        folder, source_count, target_count, file_count, time.monotonic() - start_time
    )
    target.publish(
        replace(staged, properties={"mapping_mode": mapping_mode, **asdict(result)}),
        after=base_version,
    )
    return result


@dataclass
class SnapshotSource:
    """A read-only source table, pinned to the files in its folder when ``save_file_list`` was called."""

    location: str
    schema: StructType
    file_list: VersionedTable
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    mapping_mode: str = DEFAULT_MAPPING_MODE

    def save_file_list(self) -> None:
        self.file_list.replace(self._files_now().withColumn("given_up", lit(False)))

    def given_up_files(self) -> DataFrame:
        return self.file_list.read().filter("given_up").drop("given_up")

    def read(self) -> DataFrame:
        expected = (
            self.file_list.read()
            .filter("NOT given_up")
            .select("object_uri", lit(True).alias("expected"))
        )
        files = expected.join(
            self._files_now().select("object_uri", "file_path"), "object_uri", "full"
        )
        num_missing, num_new = files.select(
            count_if(isnull("file_path")), count_if(isnull("expected"))
        ).first()
        if num_missing:
            raise MissingSourceFiles(
                f"{num_missing} listed files of {self.location} are no longer in storage"
            )
        df = (
            self.file_list.spark.read.format(self.file_format)
            .schema(self.schema)
            .load(escape_glob(self.location))
        )
        if num_new:
            new_files = files.filter(isnull("expected")).select(
                col("object_uri").alias("_file")
            )
            df = lookup_join(
                df.withColumn("_file", col("_metadata.file_path")),
                new_files,
                ["_file"],
                "left_anti",
            )
        return df.select(*map(quoted_name, self.schema.names))

    def forget_missing_files(self) -> None:
        existing_files = self._files_now().select(
            "object_uri", lit(True).alias("present")
        )
        files = self.file_list.read().join(existing_files, "object_uri", "left")
        self.file_list.replace(
            files.withColumn("given_up", isnull("present")).drop("present")
        )

    def _files_now(self) -> DataFrame:
        return list_files(self.file_list.spark, self.location)


@dataclass(frozen=True)
class CopyOutcome:
    """The outcome of a copy: a ``result`` on success, or the last attempt's ``error`` on failure."""

    target_folder: str
    attempts: int
    remedy: str | None = None
    result: CopyResult | None = None
    error: str | None = None

    def as_record(self) -> dict:
        """Return the outcome as a dict keyed by ``OUTCOME_SCHEMA`` column names."""
        record = {"attempts": self.attempts, "remedy": self.remedy}
        if self.result is None:
            return (
                record
                | build_failure_record("copy_error", self.error)
                | {"target_location": self.target_folder}
            )
        return record | {
            "outcome": "repaired" if self.remedy else "copied",
            "status": CLONED,
            "target_location": self.result.folder,
            "source_count": self.result.source_count,
            "target_count": self.result.target_count,
            "files_kept": self.result.files_kept,
            "files_copied": self.result.files_written,
            "files_removed": self.result.files_removed,
            "seconds": self.result.seconds,
        }


def build_failure_record(outcome: str, reason: str) -> dict:
    return {"outcome": outcome, "status": UNCLONED, "error_reason": reason}


def get_remedy(error: Exception) -> str | None:
    """Return the remedy for a failed copy, or None if the error is not retryable."""
    if isinstance(error, MissingSourceFiles):
        return REPAIR_SOURCE
    if isinstance(error, IncompatibleTarget | WriteConflict):
        return CLEAR_TARGET
    message = str(error)
    return next(
        (
            rule.remedy
            for rule in (*REPAIR_RULES, MISSING_FILE_RULE)
            if rule.phrase in message
        ),
        None,
    )


def copy_with_repair(source: SnapshotSource, target: VersionedTable) -> CopyOutcome:
    """Copy a table, repairing and retrying once after a recoverable failure (see ``with_one_repair``)."""

    def run_copy() -> CopyResult:
        return copy_table(
            source.read(),
            target,
            source.partition_by,
            source.file_format,
            source.mapping_mode,
        )

    remedies = {
        REPAIR_SOURCE: source.forget_missing_files,
        CLEAR_TARGET: lambda: retry_on_conflict(target.clear),
    }
    return with_one_repair(run_copy, remedies, target.folder)


def with_one_repair(
    run_copy: Callable[[], CopyResult],
    remedies: Mapping[str, Callable[[], None]],
    target_folder: str,
) -> CopyOutcome:
    """Call ``run_copy``; on a recoverable failure, apply the remedy and retry exactly once. Never raises."""
    try:
        return CopyOutcome(target_folder, attempts=1, result=run_copy())
    except Exception as error:
        remedy = get_remedy(error)
        if remedy is None:
            return CopyOutcome(target_folder, attempts=1, error=format_error(error))
    try:
        remedies[remedy]()
        return CopyOutcome(target_folder, attempts=2, remedy=remedy, result=run_copy())
    except Exception as error:
        return CopyOutcome(
            target_folder, attempts=2, remedy=remedy, error=format_error(error)
        )
