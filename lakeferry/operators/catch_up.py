"""Apply change data capture (CDC) inserts, updates and deletes on top of a bulk copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, when

from lakeferry.functions.fingerprints import HASH_FIELDS, row_digest
from lakeferry.operators.upserts import latest_per_key
from lakeferry.sources.batches import ARCHIVE_FOLDER, BatchTable
from lakeferry.sources.versioned import VersionedTable

RECORD_KEY = ["table_location", "record_id"]


def _is_delete() -> Column:
    return col("change_type").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame, *, keep_keyless: bool = False) -> DataFrame:
    """Return the most recently ingested change for each record.

    Ties are broken by preferring deletes, then the highest amount, then the row digest, so the result is
    independent of batch boundaries and row order. With ``keep_keyless``, all rows with a null key are also
    returned, including duplicates, and flagged in the column named by ``ARCHIVE_FOLDER``.
    """
    digest = row_digest(changes.schema)
    order_by = [
        "ingested_at",
        _is_delete(),
        "amount",
        *(digest[field] for field in HASH_FIELDS),
    ]
    if not keep_keyless:
        return latest_per_key(RECORD_KEY, *order_by)(changes)
    # Each null-key row forms its own group. The flag is the leading key so that the writer avoids another sort.
    has_null_key = isnull("record_id")
    extra_keys = {
        ARCHIVE_FOLDER: when(has_null_key, True),
        "_own_group": when(has_null_key, monotonically_increasing_id()),
    }
    return latest_per_key([*extra_keys, *RECORD_KEY], *order_by)(
        changes.withColumns(extra_keys)
    ).drop("_own_group")


class RecordStateStore:
    """Stores each record's state. Deletes are kept as tombstones so a late-arriving older row cannot undo them.

    During catch-up, each batch is read once and its cost depends only on its own size: its latest changes
    are appended and supersede earlier rows on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = BatchTable(spark, f"{folder}/records")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.settled = VersionedTable(spark, f"{folder}/settled")

    def merge(self, changes: DataFrame, batch: str) -> None:
        """Atomically merge the bulk load or an incremental batch. Rows with a null key are quarantined.

        A retried task must see those rows in the same order, which holds for file sources. Materialize
        ``changes`` first if it is the output of a shuffle.
        """
        self.records.append(
            get_latest_changes(changes, keep_keyless=True), batch, aside=self.quarantine
        )

    def read(self) -> DataFrame:
        return get_latest_changes(self.records.read()).filter(~_is_delete())

    def settle(self) -> DataFrame:
        """Write and return a snapshot table with one row per record. Call this once the target has caught up."""
        self.settled.replace(self.read())
        return self.settled.read()
