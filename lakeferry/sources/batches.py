"""An append-only Parquet table with one folder per batch ID."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.storage import Storage, escape_glob
from lakeferry.sources.versioned import NULL_FOLDER

# Flag column: true for rows to route to a separate table, null otherwise.
ARCHIVE_FOLDER = "_set_aside"


class BatchTable:
    """A table with atomic, idempotent appends. Each batch is staged in a hidden folder and committed by rename."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.storage = Storage(spark, self.folder)

    def append(
        self,
        df: DataFrame,
        batch_id: str | int,
        *,
        always_compute: bool = False,
        aside: BatchTable | None = None,
    ) -> None:
        """Append ``df`` unless ``batch_id`` has already been committed.

        Stateful streams must set ``always_compute``, because a replayed batch only updates state when evaluated.
        If ``aside`` is given (a table on the same storage), rows flagged with ``ARCHIVE_FOLDER`` are routed to it
        in the same pass. Its batch is committed first, so an interruption cannot lose those rows.
        """
        final_path = self._final(batch_id)
        if not self.storage.exists(final_path):
            staging_path = (
                self._write(df)
                if aside is None
                else self._write_split(df, batch_id, aside)
            )
            self.publish(staging_path, final_path)
        elif always_compute:
            df.write.format("noop").mode("append").save()

    def publish(self, staging_path: str, final_path: str) -> None:
        if not self.storage.rename(
            staging_path, final_path
        ) and not self.storage.exists(final_path):
            raise OSError(f"{staging_path} could not be renamed to {final_path}")

    def count_batches(self) -> int:
        names = (
            self.storage.subfolders(self.folder)
            if self.storage.exists(self.folder)
            else []
        )
        return sum(name.startswith("batch=") for name in names)

    def read(self) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", True).parquet(
            escape_glob(self.folder)
        )

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        staging_path = self._new_pending()
        df.write.partitionBy(*partition_by).parquet(staging_path)
        return staging_path

    def _write_split(
        self, df: DataFrame, batch_id: str | int, aside: BatchTable
    ) -> str:
        """Commit the flagged rows to ``aside`` and return the staging path of the remaining rows."""
        split_path = self._write(df, ARCHIVE_FOLDER)
        empty_df = df.drop(ARCHIVE_FOLDER).limit(0)
        if not aside.storage.exists(aside._final(batch_id)):
            aside.publish(
                aside._take_over(f"{split_path}/{ARCHIVE_FOLDER}=true", empty_df),
                aside._final(batch_id),
            )
        return self._take_over(f"{split_path}/{ARCHIVE_FOLDER}={NULL_FOLDER}", empty_df)

    def _take_over(self, partition_path: str, empty_df: DataFrame) -> str:
        """Move a partition to a staging folder. Spark skips empty partitions, so write ``empty_df`` if it is absent."""
        if not self.storage.exists(partition_path):
            return self._write(empty_df)
        staging_path = self._new_pending()
        self.storage.make_folder(self.folder)
        if not self.storage.rename(partition_path, staging_path):
            raise OSError(f"{partition_path} could not be renamed to {staging_path}")
        return staging_path

    def _new_pending(self) -> str:
        return f"{self.folder}/_pending-{uuid.uuid4().hex}"

    def _final(self, batch_id: str | int) -> str:
        return f"{self.folder}/batch={quote(str(batch_id), safe='')}"
