"""Convert CSV, JSON Lines and ORC tables to the target's columnar format."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.functions.values import quoted_name
from lakeferry.operators.table_copy import CountMismatch
from lakeferry.sources.storage import escape_glob
from lakeferry.sources.versioned import VersionedTable

RAW_RECORD = "_raw_record"

# Files with malformed records are tracked by hash bucket, so the collected set stays small for any file count.
FILE_BUCKETS = 4096

# RFC 4180 quoting with a header and LF line endings. An empty field is null if unquoted and '' if quoted.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ConversionResult:
    records_read: int
    rows_written: int
    records_quarantined: int


def read_records(
    spark: SparkSession,
    location: str,
    file_format: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read with an explicit schema. ``RAW_RECORD`` holds the raw text of malformed records and is null otherwise."""
    reader = spark.read.format(file_format)
    if file_format not in ("csv", "json"):
        df = (
            reader.schema(schema).options(**(options or {})).load(escape_glob(location))
        )
        return df.withColumn(RAW_RECORD, lit(None).cast("string"))
    if file_format == "csv":
        # Spark reads a quoted '' as null unless nullValue is overridden, so use a sentinel that appears in no file.
        reader = reader.options(**CSV_DIALECT, nullValue=uuid.uuid4().hex)
    reader = reader.options(**(options or {})).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD
    )
    return reader.schema(
        StructType([*schema, StructField(RAW_RECORD, StringType())])
    ).load(escape_glob(location))


def convert_table(
    records: DataFrame, target: VersionedTable, quarantine: VersionedTable
) -> ConversionResult:
    """Write valid records from ``read_records`` to ``target`` and quarantine the rest with their raw text and file.

    Nothing is published unless the written and quarantined counts add up to the number of records read.
    Only files in buckets that contain malformed records are rescanned.
    """
    is_valid = isnull(RAW_RECORD)
    columns = [quoted_name(name) for name in records.columns if name != RAW_RECORD]
    target_base_version = target.current()
    quarantine_base_version = quarantine.current()

    scan_metrics = Observation()
    bucket = pmod(F.hash("_metadata.file_path"), lit(FILE_BUCKETS))
    malformed_buckets = collect_set(when(~is_valid, bucket)).alias("misfit_buckets")
    observed = records.observe(
        scan_metrics, count("*").alias("records"), malformed_buckets
    )
    staged_target = target.stage(observed.filter(is_valid).select(*columns))
    buckets_to_rescan = scan_metrics.get["misfit_buckets"]
    # The parsers validate only the selected columns, so keep all parsed values to prevent column pruning.
    malformed_records = records.filter(
        ~is_valid & bucket.isin(buckets_to_rescan) if buckets_to_rescan else lit(False)
    ).select(
        col(RAW_RECORD).alias("raw_record"),
        col("_metadata.file_path").alias("source_file"),
        struct(*columns).alias("parsed"),
    )
    staged_quarantine = quarantine.stage(malformed_records)

    result = ConversionResult(
        scan_metrics.get["records"],
        target.read(staged_target).count(),
        quarantine.read(staged_quarantine).count(),
    )
    if result.records_read != result.rows_written + result.records_quarantined:
        raise CountMismatch(
            f"Records were lost on the way to {target.folder}: {result}"
        )
    quarantine.publish(staged_quarantine, after=quarantine_base_version)
    target.publish(
        replace(staged_target, properties=asdict(result)), after=target_base_version
    )
    return result
