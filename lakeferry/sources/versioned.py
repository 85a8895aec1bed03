"""Versioned tables that are replaced atomically by writing a new folder and then switching a pointer.

Plain files have no atomic overwrite: a job that fails while overwriting has already destroyed the old
data. This module therefore never overwrites or deletes files::

    <table>/data/<name>/...                 standard Spark output, one folder per write
    <table>/_versions/<n>/pointer.json      pointer to the data folder of version n

Readers resolve the latest version and get a consistent snapshot. An interrupted write leaves only an unreferenced
folder. If two writers start from the same version, the second to publish gets a ``WriteConflict``.
"""

from __future__ import annotations

import json
import random
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, when
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.functions.values import quoted_name
from lakeferry.sources.storage import Storage, escape_glob

CONFLICT_RETRIES = 20

# Spark writes both null and '' to this default partition. Strings that would end up there are escaped with a prefix.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PREFIX = "~"


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer has published a version since this writer read the table."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: the ``name`` of its data folder and the metadata needed to read it."""

    number: int = 0
    name: str | None = None
    schema: StructType = field(default_factory=StructType)
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    properties: dict = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.name is not None

    @property
    def folder_keys(self) -> dict[str, str]:
        """The derived partition key for each string partition column. The original column stays in the data files.

        A reader that inferred the values from folder names would get 7 for '007' and null for ''.
        """
        return {
            name: f"by_{name}"
            for name in self.partition_by
            if isinstance(self.schema[name].dataType, StringType)
        }


class VersionedTable:
    """A versioned table stored in ``folder``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.storage = Storage(spark, self.folder)
        self._seen = Version()

    def current(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        number = self._seen.number
        if number == 0 and self.storage.exists(self._pointer(1)):
            number = max(
                int(name)
                for name in self.storage.subfolders(f"{self.folder}/_versions")
                if name.isdigit()
            )
        while self.storage.exists(self._pointer(number + 1)):
            number += 1
        if number != self._seen.number:
            metadata = json.loads(self.storage.read_text(self._pointer(number)))[
                "version"
            ]
            self._seen = Version(
                **metadata | {"schema": StructType.fromJson(metadata["schema"])}
            )
        return self._seen

    def read(self, version: Version | None = None) -> DataFrame:
        """Read ``version`` (the current one by default), preserving the types and column order it was written with."""
        version = version or self.current()
        if not version.exists:
            raise FileNotFoundError(f"No table has been published at {self.folder}")
        keys = version.folder_keys
        schema = StructType(
            [
                *version.schema,
                *(StructField(key, StringType()) for key in keys.values()),
            ]
        )
        df = (
            self.spark.read.format(version.file_format)
            .schema(schema)
            .load(escape_glob(self.path(version.name)))
        )
        # Derive these columns from their partition keys so filters on them benefit from partition pruning.
        partition_cols = {
            name: unescape_partition_value(col(quoted_name(key))).alias(name)
            for name, key in keys.items()
        }
        return df.select(
            *(
                partition_cols.get(name, quoted_name(name))
                for name in version.schema.names
            )
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **properties: object
    ) -> None:
        """Replace the table's contents with ``rows``, regardless of its previous schema."""
        base_version = self.current()
        self.publish(
            replace(self.stage(rows, partition_by), properties=properties),
            after=base_version,
        )

    def clear(self) -> None:
        """Reset the table to its unwritten state. Data files are retained so active readers can finish."""
        self.publish(Version(), after=self.current())

    def unused_folders(self) -> list[str]:
        """List the data folders not used by the current version. A catalog entry may still reference one."""
        current_name = self.current().name
        return [
            self.path(name)
            for name in self.storage.subfolders(f"{self.folder}/data")
            if name != current_name
        ]

    def path(self, name: str) -> str:
        return f"{self.folder}/data/{name}"

    def stage(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        write: Callable[[DataFrame, Version], None] | None = None,
    ) -> Version:
        """Stage ``rows`` in a new folder. The result can be read and validated but is not yet visible to other readers.

        A custom ``write`` function, if given, receives the rows with the ``folder_keys`` columns added.
        """
        staged = Version(
            name=uuid.uuid4().hex,
            schema=rows.schema,
            partition_by=partition_by,
            file_format=file_format,
        )
        keys = staged.folder_keys
        keyed_df = rows.select(
            "*",
            *(
                _escape_partition_value(col(quoted_name(name))).alias(key)
                for name, key in keys.items()
            ),
        )
        (write or self.write_files)(keyed_df, staged)
        return staged

    def publish(self, version: Version, *, after: Version) -> None:
        """Commit ``version`` as the successor of ``after``.

        The pointer file is committed by renaming its parent folder: a folder rename never overwrites a non-empty
        folder, whereas a file rename overwrites the target on some file systems.
        """
        published = replace(version, number=after.number + 1)
        writer_id = uuid.uuid4().hex
        pointer_json = json.dumps(
            {
                "writer": writer_id,
                "version": vars(published) | {"schema": published.schema.jsonValue()},
            }
        )
        temp_folder = f"{self.folder}/_versions/pending-{writer_id}"
        pointer_path = self._pointer(published.number)
        self.storage.create_text(f"{temp_folder}/pointer.json", pointer_json)
        self.storage.rename(temp_folder, pointer_path.rpartition("/")[0])
        if self.storage.read_text(pointer_path) != pointer_json:
            raise WriteConflict(
                f"Another writer published version {published.number} of {self.folder} first"
            )
        self._seen = published

    def write_files(self, keyed_df: DataFrame, version: Version) -> None:
        """Write the data files of a staged ``version`` using Spark's built-in writer."""
        keys = (version.folder_keys.get(name, name) for name in version.partition_by)
        writer = keyed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.format(version.file_format).partitionBy(*keys).save(
            self.path(version.name)
        )

    def _pointer(self, number: int) -> str:
        return f"{self.folder}/_versions/{number}/pointer.json"


def retry_on_conflict[T](
    update: Callable[[], T], max_retries: int = CONFLICT_RETRIES
) -> T:
    """Run ``update``, retrying on ``WriteConflict`` up to ``max_retries`` times with exponential backoff and jitter."""
    for attempt in range(max_retries):
        try:
            return update()
        except WriteConflict:
            time.sleep(random.uniform(0, min(0.05 * 2**attempt, 5.0)))
    return update()


def _escape_partition_value(value: Column) -> Column:
    needs_escaping = value.isin("", NULL_FOLDER) | value.startswith(
        PARTITION_ESCAPE_PREFIX
    )
    return when(needs_escaping, concat(lit(PARTITION_ESCAPE_PREFIX), value)).otherwise(
        value
    )


def unescape_partition_value(value: Column) -> Column:
    """Recover a partition column's original value from its escaped partition key."""
    return when(
        value.startswith(PARTITION_ESCAPE_PREFIX),
        substr(value, lit(len(PARTITION_ESCAPE_PREFIX) + 1)),
    ).otherwise(value)
