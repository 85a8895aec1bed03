"""Copy the folder backing one or more catalog tables to a regular table at the target location."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.failure_rules import CLEAR_TARGET, REPAIR_SOURCE
from lakeferry.functions.locations import child_path, parent_folder, relative_path
from lakeferry.functions.naming import LAKE_FORMAT, LOG_FOLDER
from lakeferry.operators.file_copy import copy_incrementally, get_file_list_table
from lakeferry.operators.skew import salted_join
from lakeferry.operators.table_copy import (
    CopyOutcome,
    CopyResult,
    CountMismatch,
    with_one_repair,
)
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.catalog import (
    describe_table,
    has_catalog_partitions,
    list_partitions,
    sql_name,
)
from lakeferry.sources.literals import local_rows
from lakeferry.sources.storage import Storage, list_files, list_objects, escape_glob


@dataclass(frozen=True)
class CatalogCopy:
    """Copies the folder shared by the tables in ``full_names``. Each table's row count must match the copy's."""

    spark: SparkSession
    full_names: Sequence[str]
    target_folder: str

    @property
    def given_up_files(self) -> BatchTable:
        """Table holding the ``object_uri`` of every source file that a repair dropped as missing."""
        return BatchTable(self.spark, f"{self.target_folder}/_given_up/files")

    def run_with_repair(self) -> CopyOutcome:
        repair_actions = {
            REPAIR_SOURCE: self._forget_missing_files,
            CLEAR_TARGET: self._forget_earlier_copy,
        }
        return with_one_repair(self.run, repair_actions, self.target_folder)

    def run(self) -> CopyResult:
        """Copy changed files, including a lake table's log, and verify that source and target row counts match."""
        start_time = time.monotonic()
        table_info = describe_table(self.spark, self.full_names[0])
        source_df = self.spark.table(sql_name(self.full_names[0]))
        source_counts = {
            self.spark.table(sql_name(name)).count() for name in self.full_names
        }
        copy_stats = copy_incrementally(self._files(table_info), self.target_folder)

        reader = self.spark.read.format(table_info["table_format"])
        # A lake table stores its schema in its log, and the connector rejects a user-specified schema.
        if table_info["table_format"] == LAKE_FORMAT:
            target_count = reader.load(self.target_folder).count()
        else:
            target_count = (
                reader.schema(source_df.schema)
                .load(escape_glob(self.target_folder))
                .count()
            )
        if source_counts != {target_count}:
            raise CountMismatch(
                f"Read {sorted(source_counts)} rows, but found {target_count} in {self.target_folder}"
            )
        metrics = (
            copy_stats.files_copied,
            time.monotonic() - start_time,
            copy_stats.files_kept,
            copy_stats.files_removed,
        )
        return CopyResult(self.target_folder, target_count, target_count, *metrics)

    def _files(self, table_info: dict) -> DataFrame:
        """List the table's files like ``list_files``. Paths use the partition name, regardless of its location."""
        location = table_info["table_location"]
        if not has_catalog_partitions(table_info):
            return list_files(
                self.spark,
                location,
                (
                    [".", LOG_FOLDER]
                    if table_info["table_format"] == LAKE_FORMAT
                    else None
                ),
            )
        partitions = list_partitions(self.spark, self.full_names[0])
        external_locations = (
            partitions.filter(~col("location").startswith(f"{location}/"))
            .select("location")
            .distinct()
        )
        folders = [
            folder
            for (folder,) in external_locations.toLocalIterator()
            if Storage(self.spark, folder).exists(folder)
        ]
        objects = list_objects(self.spark, [location, *folders]).withColumn(
            "location", parent_folder("object_path")
        )
        file_path = child_path("folder", relative_path("object_path", "location"))
        files = salted_join(objects, partitions, ["location"])
        return files.withColumn("file_path", file_path).drop(*partitions.columns)

    def _forget_missing_files(self) -> None:
        """Refresh each table's cached file listing and record previously listed files that are now missing."""
        for name in map(sql_name, self.full_names):
            cached_files = set(self.spark.table(name).inputFiles())
            self.spark.catalog.refreshTable(name)
            missing_files = [
                {"object_uri": file}
                for file in cached_files.difference(self.spark.table(name).inputFiles())
            ]
            self.given_up_files.append(
                local_rows(self.spark, missing_files, "object_uri string"),
                uuid.uuid4().hex,
            )

    def _forget_earlier_copy(self) -> None:
        """Clear the saved file list so that the next copy compares every file by content."""
        get_file_list_table(self.spark, self.target_folder).clear()
