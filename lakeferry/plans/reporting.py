"""Append a completed launch to the lake's history tables for downstream checks, reports and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from lakeferry.plans.launch import Launch
from lakeferry.sources.lake import SCHEMAS, Lake
from lakeferry.sources.literals import local_rows

HISTORY_TABLES = ("job_runs", "copy_outcomes")


def report_launch(lake: Lake, launch: Launch, audit_df: DataFrame) -> None:
    """Append the launch's parameters to ``job_runs`` and its audit rows to ``copy_outcomes``. Call once per launch.

    Each attempt uses the launch's run time as its start time, so any later commit makes its copy stale. Its finish
    time is the start time plus that table's copy duration.
    """
    parameters = {
        "run_time": launch.run_time,
        "run_date": launch.run_date,
        "schema_name": launch.schema,
        "tables_to_clone": launch.mode,
        "target_container": launch.target_container,
        "type_of_data": launch.type_of_data,
        "config_params": "{}",
    }
    lake.append("job_runs", local_rows(lake.spark, [parameters], SCHEMAS["job_runs"]))

    finished_at = timestamp_micros(
        unix_micros("run_time") + (col("seconds") * 1e6).cast("bigint")
    )
    outcomes = launch.own_rows(audit_df).withColumns(
        {"started_at": col("run_time"), "finished_at": finished_at}
    )
    lake.append(
        "copy_outcomes",
        outcomes.fillna("", ["db_location", "source_location", "target_location"]),
    )
