"""Replay a stored table as a stream, so a streaming job can backfill history before processing new files."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from lakeferry.session import get_shuffle_partitions
from lakeferry.sources.lake import Lake
from lakeferry.sources.storage import Storage, list_files, escape_glob
from lakeferry.workspace import new_scratch_folder

REPLAY_BATCHES = 3
UNLIMITED_FILE_AGE = "36500d"


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream.

    Spark tracks the names of files within ``max_file_age`` of the newest file and ignores anything older.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", max_file_age).parquet(escape_glob(folder))


def replay_as_stream(
    lake: Lake, table: str, batches: int = REPLAY_BATCHES, order: str | None = None
) -> DataFrame:
    """Replay all rows of ``table`` as a stream of approximately ``batches`` micro-batches.

    A table with enough files is streamed in place. Spark splits micro-batches only at file boundaries, so a table
    with too few files is first repartitioned into a scratch folder, using range partitioning on ``order`` if given.
    """
    spark = lake.spark
    df = lake.table(table)
    folder = lake.path(table)
    num_files = (
        0
        if Storage(spark, folder).is_file(folder)
        else list_files(spark, folder).count()
    )
    if num_files < batches:
        num_files = max(batches, get_shuffle_partitions(spark))
        folder = new_scratch_folder(spark, f"{table}-feed")
        # Use the input partition ID as a tiebreaker so a skewed value can span multiple files.
        repartitioned_df = (
            df.repartitionByRange(num_files, order, spark_partition_id())
            if order
            else df.repartition(num_files)
        )
        repartitioned_df.write.parquet(folder)
    return read_folder_stream(spark, folder, df.schema, math.ceil(num_files / batches))


def split_by_time(
    df: DataFrame, column: str, boundaries: Sequence[datetime]
) -> dict[str, DataFrame]:
    """Split ``df`` into chronological batches keyed by time range. Each boundary is a batch's inclusive start."""
    batches = {}
    for start, end in itertools.pairwise([None, *sorted(boundaries), None]):
        batch_df = df.filter(col(column) >= start) if start else df
        batches[f"{start} to {end}"] = (
            batch_df.filter(col(column) < end) if end else batch_df
        )
    return batches
