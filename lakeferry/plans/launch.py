"""Parameters for a single migration launch."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, unix_micros, xxhash64

from lakeferry.functions.naming import DEVELOPMENT_SCHEMA, UNCLONED, is_rerun_mode
from lakeferry.operators.audits import AuditStore


@dataclass(frozen=True)
class Launch:
    """The scope and target of a migration launch.

    ``schema`` selects the development or production databases. A ``mode`` of 'uncloned' (case-insensitive)
    re-runs the failures recorded under ``run_date``; any other value starts a full run.
    ``run_date`` is a free-form label, and ``run_time`` distinguishes launches with the same label.
    """

    schema: str
    mode: str
    run_date: str
    target_container: str
    type_of_data: str
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def is_rerun(self) -> bool:
        return self.mode.lower() == UNCLONED

    @property
    def suffix_set(self) -> str:
        return "dev" if self.schema == DEVELOPMENT_SCHEMA else "prod"

    def check(self) -> None:
        """Raise ``ValueError`` if the target container name would produce invalid locations."""
        if not self.target_container or set(self.target_container) & set("/@"):
            raise ValueError(f"Not a container name: {self.target_container!r}")

    def stamp(self, outcomes: DataFrame) -> DataFrame:
        """Add an attempt ID and this launch's run time and run date to ``outcomes`` (one row per table)."""
        run_time = lit(self.run_time)
        return outcomes.withColumns(
            {
                "attempt_id": xxhash64(run_time, "full_name"),
                "run_time": run_time,
                "run_date": lit(self.run_date),
            }
        )

    def record(self, attempts: DataFrame, audits: AuditStore) -> None:
        """Write the output of ``stamp`` to the audit tables according to the launch mode."""
        audits.record_run(attempts, self.is_rerun)

    def own_rows(self, audit_df: DataFrame) -> DataFrame:
        return audit_df.filter(
            (col("run_time") == self.run_time) & (col("run_date") == self.run_date)
        )


def get_latest_full_launch(launches: DataFrame) -> Launch | None:
    """Return the latest recorded launch that was not a re-run, if any."""
    parameter_columns = (
        "schema_name",
        "tables_to_clone",
        "run_date",
        "target_container",
        "type_of_data",
    )
    full_runs = launches.filter(~is_rerun_mode("tables_to_clone")).orderBy(
        desc("run_time")
    )
    row = full_runs.select(
        *parameter_columns, unix_micros("run_time").alias("micros")
    ).first()
    if row is None:
        return None
    run_time = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=row.micros)
    return Launch(*(row[name] for name in parameter_columns), run_time)
