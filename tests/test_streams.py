"""Test the streaming jobs against restarts, late and duplicate rows, and replay of the last micro-batch."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_diff
from pyspark.sql.types import StructType

from lakeferry.sources.feeds import read_folder_stream, replay_as_stream
from lakeferry.sources.lake import SCHEMAS, Lake
from lakeferry.streaming.commits import FileArrivals, FileMirror, WriteBursts
from lakeferry.streaming.job import ROCKSDB_STATE_SETTINGS
from lakeferry.streaming.outcomes import FailureRates, RetryQueue
from lakeferry.streaming.row_copy import RowCopy
from tests.small_lake import SOURCE, TARGET
from tests.support import (
    START,
    timestamp_at,
    settings,
    to_sorted_tuples,
    write_parquet_file,
)


class FileStreamSource:
    """A folder-backed streaming source for one lake table."""

    def __init__(self, spark, root: Path, table: str):
        self.table = table
        self.folder = root / f"{table}.parquet"
        self.folder.mkdir()
        self.rows = read_folder_stream(
            spark, str(self.folder), SCHEMAS[table], files_per_batch=1
        )

    def deliver(self, *records: dict):
        write_parquet_file(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            list(records),
        )
        return self.rows


def delete_last_checkpoint_commit(job) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def minutes_since_start(column: str):
    return timestamp_diff("MINUTE", lit(START), col(column)).alias(column)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_rows_are_copied_exactly_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "lake_rows")
    job = RowCopy(
        spark,
        f"{tmp_path}/job",
        StructType.fromDDL(SCHEMAS["lake_rows"]),
        ["load_date"],
    )
    job.catch_up(source.deliver({"record_id": 1}, {"record_id": 1}))
    delete_last_checkpoint_commit(job)
    write_parquet_file(
        Path(job.target, "load_date=2025-03-01", "half-a-batch.parquet"),
        "lake_rows",
        [{"record_id": 9}],
    )
    copied_df = job.catch_up(
        source.deliver({"record_id": None, "ingested_at": timestamp_at(days=-400)})
    )
    assert to_sorted_tuples(copied_df, "record_id") == [(None,), (1,), (1,)]


def test_table_with_enough_files_is_replayed_in_place(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "lake_rows")
    for record_id in range(6):
        source.deliver({"record_id": record_id})
    job = RowCopy(spark, f"{tmp_path}/job", source.rows.schema, ["load_date"])
    query = job.start(replay_as_stream(Lake(spark, tmp_path), "lake_rows", batches=3))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2]
    assert str(source.folder) in query.lastProgress.sources[0].description
    assert job.read().count() == 6


def test_late_success_resolves_only_earlier_failures(spark, tmp_path):
    def attempt(name, attempt_id, status):
        return {
            "full_name": name,
            "attempt_id": attempt_id,
            "status": status,
            "error_reason": f"error {attempt_id}",
        }

    source = FileStreamSource(spark, tmp_path, "copy_outcomes")
    job = RetryQueue(spark, f"{tmp_path}/job")
    columns = ("full_name", "open_failures", "error_reason")
    failures = [
        attempt("a", 1, "uncloned"),
        attempt("a", 3, "uncloned"),
        attempt("b", 4, "uncloned"),
    ]
    assert to_sorted_tuples(job.catch_up(source.deliver(*failures)), *columns) == [
        ("a", 2, "error 3"),
        ("b", 1, "error 4"),
    ]
    delete_last_checkpoint_commit(job)
    queue_df = job.catch_up(
        source.deliver(attempt("a", 2, "cloned"), attempt("b", 5, "cloned"), *failures)
    )
    assert to_sorted_tuples(queue_df, *columns) == [("a", 1, "error 3")]


def test_failure_rates_deduplicate_late_attempts_and_window_by_event_time(
    spark, tmp_path
):
    def attempt(attempt_id, status, **elapsed):
        return {
            "attempt_id": attempt_id,
            "status": status,
            "started_at": timestamp_at(**elapsed),
            "source_location": SOURCE,
        }

    source = FileStreamSource(spark, tmp_path, "copy_outcomes")
    job = FailureRates(spark, f"{tmp_path}/job")
    job.catch_up(
        source.deliver(
            attempt(1, "cloned", minutes=0), attempt(2, "cloned", minutes=60_000)
        )
    )
    delete_last_checkpoint_commit(job)
    rates_df = job.catch_up(
        source.deliver(
            attempt(1, "cloned", minutes=0), attempt(3, "uncloned", minutes=30)
        )
    )
    assert to_sorted_tuples(
        rates_df,
        minutes_since_start("period_start"),
        "account",
        "attempts",
        "failure_rate",
    ) == [
        (-30, "one", 1, 0.0),
        (0, "one", 2, 0.5),
        (30, "one", 1, 1.0),
        (59_970, "one", 1, 0.0),
        (60_000, "one", 1, 0.0),
    ]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "copy_outcomes")
    job = FailureRates(spark, f"{tmp_path}/job")
    job.catch_up(source.deliver({"attempt_id": 1}))
    assert (
        "RocksDBStateStoreProvider"
        in Path(job.folder, "checkpoint/offsets/0").read_text()
    )
    assert not [key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None)]


def test_file_mirror_uses_commit_version_not_arrival_order(spark, tmp_path):
    def entry(file, version, entry_type, location=SOURCE):
        return {
            "table_location": location,
            "file_path": file,
            "commit_version": version,
            "entry_type": entry_type,
        }

    source = FileStreamSource(spark, tmp_path, "file_log")
    job = FileMirror(spark, f"{tmp_path}/job", "new")
    first_batch = [
        entry("a", 2, "remove"),
        entry("b", 2, "remove"),
        entry("c", 1, "add"),
        entry("d", 1, "add", "dbfs:/t"),
    ]
    assert to_sorted_tuples(
        job.catch_up(source.deliver(*first_batch)), "target_path"
    ) == [(f"{TARGET}/c",)]
    delete_last_checkpoint_commit(job)
    files_df = job.catch_up(
        source.deliver(
            entry("a", 1, "add"), entry("b", 3, "add"), entry("c", 3, "remove")
        )
    )
    assert to_sorted_tuples(files_df, "target_path") == [(f"{TARGET}/b",)]
    assert to_sorted_tuples(job.quarantine.read(), "table_location") == [("dbfs:/t",)]


def test_late_entry_merges_two_bursts(spark, tmp_path):
    def entry(minute):
        return {
            "commit_version": minute,
            "committed_at": timestamp_at(minutes=minute),
            "file_path": "f",
            "size_bytes": 5,
        }

    source = FileStreamSource(spark, tmp_path, "file_log")
    job = WriteBursts(spark, f"{tmp_path}/job")
    columns = (
        minutes_since_start("burst_start"),
        minutes_since_start("burst_end"),
        "commits",
        "bytes_added",
    )
    assert to_sorted_tuples(
        job.catch_up(source.deliver(entry(0), entry(60))), *columns
    ) == [(0, 0, 1, 5), (60, 60, 1, 5)]
    delete_last_checkpoint_commit(job)
    bursts_df = job.catch_up(source.deliver(entry(30), entry(60), entry(91)))
    assert to_sorted_tuples(bursts_df, *columns) == [(0, 60, 3, 15), (91, 91, 1, 5)]


def test_batch_prunes_slot_partitions_of_unaffected_bursts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "file_log")
    job = WriteBursts(spark, f"{tmp_path}/job")
    for version, day in enumerate([0, 100]):
        job.catch_up(
            source.deliver(
                {"commit_version": version, "committed_at": timestamp_at(days=day)}
            )
        )
    oldest_file = min(
        tmp_path.glob("job/slots/data/*/*/*.parquet"), key=lambda file: file.parent.name
    )
    oldest_file.write_text("made unreadable for the test")
    bursts_df = job.catch_up(
        source.deliver(
            {"commit_version": 2, "committed_at": timestamp_at(days=100, minutes=1)}
        )
    )
    assert to_sorted_tuples(bursts_df, "commits") == [(1,), (2,)]


def test_file_and_copy_are_joined_regardless_of_arrival_order(spark, tmp_path):
    def entries(*files):
        return [{"table_location": SOURCE, "file_path": file} for file in files]

    def copy(file, **elapsed):
        return {
            "object_path": f"{TARGET}/{file}",
            "modified_at": timestamp_at(**elapsed),
        }

    log_source = FileStreamSource(spark, tmp_path, "file_log")
    listing_source = FileStreamSource(spark, tmp_path, "storage_listing")
    job = FileArrivals(spark, f"{tmp_path}/job", "new")
    arrivals_df = job.catch_up(
        log_source.deliver(*entries("a", "c")),
        listing_source.deliver(copy("b", seconds=1.9)),
    )
    assert to_sorted_tuples(arrivals_df, "file_path", "lag_seconds") == [
        ("a", None),
        ("c", None),
    ]
    delete_last_checkpoint_commit(job)
    late_copies = copy("a", days=7), copy("c", days=7, microseconds=1)
    arrivals_df = job.catch_up(
        log_source.deliver(*entries("a", "b")), listing_source.deliver(*late_copies)
    )
    assert to_sorted_tuples(arrivals_df, "file_path", "lag_seconds") == [
        ("a", 7 * 24 * 3600),
        ("b", 1),
        ("c", None),
    ]
