"""Incremental table updates that read and write only the partitions affected by a batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    pmod,
    regexp_extract,
    row_number,
    url_decode,
    url_encode,
    xxhash64,
)

from lakeferry.functions.locations import child_path
from lakeferry.functions.values import quoted_name
from lakeferry.operators.file_copy import (
    get_partition_folders,
    read_folders,
    is_accessible_from_executors,
    write_folders,
)
from lakeferry.operators.skew import cluster_by
from lakeferry.session import default_settings, get_shuffle_partitions
from lakeferry.sources.storage import escape_glob
from lakeferry.sources.versioned import (
    Version,
    VersionedTable,
    retry_on_conflict,
    unescape_partition_value,
)
from lakeferry.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_folder,
)

BUCKET = "bucket"

# Session config key and default: the maximum number of partitions to pass directly to Spark's native reader and writer.
MAX_LISTED_FOLDERS = ("spark.lakeferry.maxListedFolders", "200")

# Spark keeps a scan's entire file index in one process, and by default runs one listing task per folder.
FOLDERS_PER_SCAN = 10_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Takes the existing rows and an incoming batch, and returns the new contents of the affected partitions.
type Merge = Callable[[DataFrame, DataFrame], DataFrame]


def latest_per_key(
    keys: Sequence[str], *order: Column | str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that deduplicates by key, keeping the row with the highest ``order``. Nulls rank lowest.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key, even for hot keys.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*map(desc, order))
        return (
            rows.withColumn("_place", row_number().over(window))
            .filter("_place = 1")
            .drop("_place")
        )

    return deduplicate


class PartitionedTable:
    """A table partitioned by a single non-null string ``column``.

    An update writes the changed partitions as a new version, along with a manifest of the folders of all unchanged
    partitions. Updates are atomic and are retried on concurrent write conflicts.

    Above ``MAX_LISTED_FOLDERS`` partitions, executor tasks write, list and read the same folders directly, and the
    written folders are also recorded in a manifest, so no step processes partitions sequentially. If the storage is
    only accessible through Hadoop, Spark writes the partitions and reads existing ones in groups of
    ``FOLDERS_PER_SCAN``.
    """

    def __init__(self, spark: SparkSession, folder: str, column: str) -> None:
        self.spark = spark
        self.column = column
        self.versions = VersionedTable(spark, folder)
        self._data = self.versions.storage.qualified(self.versions.path(""))

    def exists(self) -> bool:
        return self.versions.current().exists

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that appear in ``partitions_of``."""
        version = self.versions.current()
        if (
            partitions_of is None
            and version.number <= 1
            and not self._has_own_list(version)
        ):
            return self.versions.read(version)
        return self._read(version, self._folders(version), partitions_of)

    def update(
        self, rows: DataFrame, merge: Merge | None = None, **properties: object
    ) -> None:
        """Overwrite the partitions that appear in ``rows``, merging in their existing rows if ``merge`` is given."""
        affected_partitions, metrics = materialize_with_metrics(
            rows.select(self.column).distinct(), partitions=count("*")
        )
        write = self._write_many if metrics["partitions"] > self._max_listed() else None

        def try_commit() -> None:
            base, output_df = self.versions.current(), rows
            if base.exists:
                folders = materialize(self._folders(base))
                output_df = (
                    merge(self._read(base, folders, affected_partitions), rows)
                    if merge
                    else rows
                )
            staged = self.versions.stage(
                cluster_by(output_df, [self.column]), [self.column], "parquet", write
            )
            if base.exists:
                folders.join(
                    affected_partitions, self.column, "left_anti"
                ).write.parquet(self._list_path("other", staged))
            self.versions.publish(replace(staged, properties=properties), after=base)

        retry_on_conflict(try_commit)

    def _write_many(self, keyed_df: DataFrame, version: Version) -> None:
        key = version.folder_keys[self.column]
        if is_accessible_from_executors(self.spark, self._data):
            files = write_folders(keyed_df, key, f"{self._data}/{version.name}")
        else:
            self.versions.write_files(keyed_df, version)
            files = get_partition_folders(keyed_df, key)
        folder = child_path(
            lit(version.name), F.replace(url_encode("folder"), lit("+"), lit("%20"))
        )
        manifest = files.select(
            unescape_partition_value(col(key)).alias(self.column),
            folder.alias("folder"),
        )
        manifest.distinct().write.parquet(self._list_path("own", version))

    def _folders(self, version: Version) -> DataFrame:
        """Return each partition with its ``folder``, URI-encoded and relative to the table's data directory."""
        if self._has_own_list(version):
            written_folders = self._list("own", version)
        else:
            folder = regexp_extract(
                "_metadata.file_path", r"([^/]*/[^/]*)/[^/]*\z", 1
            ).alias("folder")
            written_folders = (
                self.versions.read(version).select(self.column, folder).distinct()
            )
        return (
            written_folders
            if version.number == 1
            else written_folders.union(self._list("other", version))
        )

    def _read(
        self, version: Version, folders: DataFrame, partitions_of: DataFrame | None
    ) -> DataFrame:
        if partitions_of is not None:
            folders = folders.join(
                partitions_of.select(self.column).distinct(), self.column, "left_semi"
            )
        first_folders = folders.take(self._max_listed() + 1)
        if len(first_folders) <= self._max_listed():
            return self._scan(version, first_folders)
        if is_accessible_from_executors(self.spark, self._data):
            folder = child_path(
                lit(self._data), url_decode(F.replace("folder", lit("+"), lit("%2B")))
            )
            # Materialize to get size statistics for join planning and to open the small files only once.
            return materialize(
                read_folders(
                    folders.select(folder.alias("folder")),
                    version.schema,
                    required=True,
                )
            )
        return self._scan_in_groups(version, folders)

    def _scan_in_groups(self, version: Version, folders: DataFrame) -> DataFrame:
        scratch_path = new_scratch_folder(self.spark, "step")
        for group in batched(folders.toLocalIterator(), FOLDERS_PER_SCAN):
            with default_settings(
                self.spark,
                {LISTING_TASKS: str(self.spark.sparkContext.defaultParallelism)},
            ):
                rows = self._scan(version, group)
            rows.hint("rebalance").write.mode("append").parquet(scratch_path)
        return self.spark.read.schema(version.schema).parquet(escape_glob(scratch_path))

    def _scan(self, version: Version, folders: Sequence[Row]) -> DataFrame:
        paths = [
            escape_glob(self.versions.path(unquote(row.folder))) for row in folders
        ]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _max_listed(self) -> int:
        return int(self.spark.conf.get(*MAX_LISTED_FOLDERS))

    def _has_own_list(self, version: Version) -> bool:
        return version.exists and self.versions.storage.exists(
            self._list_path("own", version)
        )

    def _list(self, kind: str, version: Version) -> DataFrame:
        reader = self.spark.read.schema(
            f"{quoted_name(self.column)} string, folder string"
        )
        return reader.parquet(escape_glob(self._list_path(kind, version)))

    def _list_path(self, kind: str, version: Version) -> str:
        return f"{self.versions.folder}/{kind}_partitions/{version.name}"


class BucketedTable:
    """A state table hash-bucketed by ``keys``. The first writer's shuffle partition count sets the bucket count.

    If ``period`` is given, each period value gets its own set of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        period: Column | None = None,
    ) -> None:
        self.stored = PartitionedTable(spark, folder, BUCKET)
        self._buckets = self.stored.versions.current().properties.get(
            "buckets", get_shuffle_partitions(spark)
        )
        self._bucket = concat_ws(
            "-", lit(period), pmod(xxhash64(*keys), lit(self._buckets))
        )

    def upsert(self, batch: DataFrame, merge: Merge) -> DataFrame:
        """Merge ``batch`` into the affected buckets and return the materialized batch for reuse."""
        batch = materialize(batch)

        def merge_buckets(existing: DataFrame, _: DataFrame) -> DataFrame:
            return merge(existing.drop(BUCKET), batch).withColumn(BUCKET, self._bucket)

        self.stored.update(
            batch.withColumn(BUCKET, self._bucket), merge_buckets, buckets=self._buckets
        )
        return batch

    def read(self, buckets_of: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the keys in ``buckets_of`` hash to."""
        buckets = (
            None if buckets_of is None else buckets_of.withColumn(BUCKET, self._bucket)
        )
        return self.stored.read(buckets).drop(BUCKET)


def replace_by_key(*keys: str) -> Merge:
    """Return a merge function in which batch rows replace all existing rows with the same ``keys``."""
    return lambda existing, batch: batch.unionByName(
        existing.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    )


def merge_with_resolver(resolver: Callable[[DataFrame], DataFrame]) -> Merge:
    """Return a merge function that applies ``resolver`` to the union of the existing rows and the batch."""
    return lambda existing, batch: resolver(existing.unionByName(batch))
