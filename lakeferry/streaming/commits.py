"""Streaming jobs on the commit feed: file mirroring, write burst sessionization, and file arrival tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.functions.locations import (
    SCHEME,
    child_path,
    is_mappable,
    target_location,
)
from lakeferry.functions.values import micros_between, time_bucket, sum_or_zero
from lakeferry.operators.commit_log import FILE_KEY, filter_file_entries, is_add
from lakeferry.operators.skew import LookupTable
from lakeferry.operators.upserts import (
    BucketedTable,
    latest_per_key,
    merge_with_resolver,
)
from lakeferry.sources.batches import BatchTable
from lakeferry.streaming.job import StreamJob

ENTRY_KEY = ["table_location", "commit_version", "file_path"]
BURST_GAP = timedelta(minutes=30)
SLOT_PERIOD = timedelta(days=30)
ARRIVAL_DEADLINE = timedelta(hours=168)
MICROSECOND = timedelta(microseconds=1)


def _target_path(target_container: str) -> Column:
    return child_path(target_location("table_location", target_container), "file_path")


class FileMirror(StreamJob):
    """The files that the target container must hold.

    The stored list is the only state. Removed files stay in it as markers, so an 'add' that arrives after
    its own removal loses against the higher version.
    """

    def __init__(self, spark: SparkSession, folder: str, target_container: str) -> None:
        super().__init__(spark, folder)
        self.target_container = target_container
        self.files = BatchTable(spark, f"{folder}/files")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._deciding = latest_per_key(FILE_KEY, "commit_version")

    def writer(self, commit_log: DataFrame) -> DataStreamWriter:
        return filter_file_entries(commit_log).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        mappable = is_mappable("table_location")
        self.quarantine.append(batch_df.filter(~mappable).distinct(), batch_id)
        changes = batch_df.filter(mappable).select(
            *FILE_KEY, "commit_version", "size_bytes", "entry_type"
        )
        self.files.append(self._deciding(changes), batch_id)

    def read(self) -> DataFrame:
        active_files = (
            self._deciding(self.files.read()).filter(is_add()).drop("entry_type")
        )
        return active_files.withColumn(
            "target_path", _target_path(self.target_container)
        )


def aggregate_commit_slots(entries: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate distinct log entries by table, version and time slot. Entries in a slot are at most ``gap`` apart."""
    return entries.groupBy(
        "table_location",
        time_bucket("committed_at", gap).alias("slot"),
        "commit_version",
    ).agg(
        F.min("committed_at").alias("first_at"),
        F.max("committed_at").alias("last_at"),
        count_if(is_add()).alias("files_added"),
        sum_or_zero(when(is_add(), col("size_bytes"))).alias("bytes_added"),
    )


def sessionize_commit_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize the output of ``aggregate_commit_slots`` into bursts.

    The window processes one row per slot, regardless of the table's commit volume.
    """
    table_window = Window.partitionBy("table_location").orderBy("slot")
    idle_micros = micros_between(lag("last_at").over(table_window), "first_at")
    is_burst_start = idle_micros.isNull() | (idle_micros > gap // MICROSECOND)
    burst_starts = (
        slots.groupBy("table_location", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opened_at", when(is_burst_start, col("first_at")))
        .select(
            "table_location",
            "slot",
            F.max("opened_at").over(table_window).alias("burst_start"),
        )
    )
    return (
        slots.join(burst_starts, ["table_location", "slot"])
        .groupBy("table_location", "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            count_distinct("commit_version").alias("commits"),
            F.sum("files_added").alias("files_added"),
            F.sum("bytes_added").alias("bytes_added"),
        )
    )


class WriteBursts(StreamJob):
    """Sessionizes each table's commits into bursts.

    Each micro-batch recomputes the bursts it extends or merges, using only their slots. Spark's session
    windows would require a watermark and would sort each table's entries in a single task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = BURST_GAP
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.slots = BucketedTable(
            spark, f"{folder}/slots", ["table_location"], col("period")
        )
        self.bursts = BucketedTable(spark, f"{folder}/bursts", ["table_location"])

    def writer(self, commit_log: DataFrame) -> DataStreamWriter:
        deduped = commit_log.select(
            *ENTRY_KEY, "committed_at", "entry_type", "size_bytes"
        ).dropDuplicates(ENTRY_KEY)
        return deduped.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "period": time_bucket("first_at", SLOT_PERIOD),
            "batch_id": lit(batch_id),
        }
        new_slots = self.slots.upsert(
            aggregate_commit_slots(batch_df, self.gap).withColumns(metadata_columns),
            merge_with_resolver(DataFrame.distinct),
        )
        spans = self._spans(new_slots)
        periods = explode(
            sequence(
                time_bucket("since", SLOT_PERIOD), time_bucket("until", SLOT_PERIOD)
            )
        )
        candidate_slots = spans.join(
            self.slots.read(spans.table.withColumn("period", periods)),
            ["table_location"],
        )

        def merge_bursts(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
            unaffected = spans.join(existing, ["table_location"], "left").filter(
                ~_is_in_span("burst_start")
            )
            return unaffected.select(*existing.columns).unionByName(recomputed)

        self.bursts.upsert(
            sessionize_commit_slots(
                candidate_slots.filter(_is_in_span("first_at")), self.gap
            ),
            merge_bursts,
        )

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _spans(self, new_slots: DataFrame) -> LookupTable:
        """Return each table's time range (``since`` to ``until``) covering its new slots and adjacent bursts."""
        bounds = F.min("first_at").alias("since"), F.max("last_at").alias("until")
        spans = LookupTable(new_slots.groupBy("table_location").agg(*bounds))
        if not self.bursts.stored.exists():
            return spans
        idle_micros = greatest(
            micros_between("burst_end", "since"), micros_between("until", "burst_start")
        )
        adjacent_bursts = spans.join(
            self.bursts.read(new_slots), ["table_location"]
        ).filter(idle_micros <= self.gap // MICROSECOND)
        intervals = adjacent_bursts.select(
            "table_location", "burst_start", "burst_end"
        ).union(spans.table)
        return LookupTable(
            intervals.toDF("table_location", "first_at", "last_at")
            .groupBy("table_location")
            .agg(*bounds)
        )


def _is_in_span(timestamp_column: str) -> Column:
    return col(timestamp_column).between(col("since"), col("until")).eqNullSafe(True)


class FileArrivals(StreamJob):
    """Each added file with the time at which its copy appeared in the target container, if it did in time.

    An outer join of streams reports a miss only after a watermark. Instead every file is stored as unmatched
    at once, and the result of the inner join overrides that whenever it comes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target_container: str,
        deadline: timedelta = ARRIVAL_DEADLINE,
    ) -> None:
        super().__init__(spark, folder)
        self.target_container = target_container
        self.deadline = deadline
        self.arrivals = BatchTable(spark, f"{folder}/arrivals")
        self._matches_first = latest_per_key(ENTRY_KEY, "arrived_at")

    def writer(self, commit_log: DataFrame, listing: DataFrame) -> DataStreamWriter:
        added_files = (
            filter_file_entries(commit_log)
            .filter(is_add() & is_mappable("table_location"))
            .select(*ENTRY_KEY, "committed_at")
        )
        target_objects = listing.filter(
            col("object_path").startswith(f"{SCHEME}{self.target_container}@")
        ).select("object_path", col("modified_at").alias("arrived_at"))
        lag_micros = micros_between("committed_at", "arrived_at")
        matched = (
            added_files.dropDuplicates(ENTRY_KEY)
            .withColumn("object_path", _target_path(self.target_container))
            .join(target_objects, "object_path")
            .filter(lag_micros.between(0, self.deadline // MICROSECOND))
            .select(
                *added_files.columns,
                "arrived_at",
                floor(lag_micros / 1_000_000).alias("lag_seconds"),
            )
        )
        return matched.unionByName(
            added_files, allowMissingColumns=True
        ).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.append(
            self._matches_first(batch_df), batch_id, always_compute=True
        )

    def read(self) -> DataFrame:
        return self._matches_first(self.arrivals.read())
