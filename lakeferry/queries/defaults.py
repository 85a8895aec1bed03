"""Default parameters for the built-in jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from lakeferry.workspace import new_scratch_folder

TYPE_OF_DATA = "Non-Enterprise"
SCHEMA = "coreprod"
SUFFIX_SET = "prod"

# New launches copy to NEW_CONTAINER; FILLED_CONTAINER holds the copies from earlier launches.
NEW_CONTAINER = "unified"
FILLED_CONTAINER = "central-lake"

LAST_RUN_DATE = "2025-04-21"
STOPPED_RUN_DATE = "2025-04-14"
START_OF_APRIL = datetime(2025, 4, 1, tzinfo=UTC)


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    return output or new_scratch_folder(spark, prefix)
