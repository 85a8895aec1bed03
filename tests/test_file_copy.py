"""Tests for byte-for-byte and incremental file copies."""

import hashlib
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from lakeferry.operators.file_copy import (
    copy_files,
    copy_incrementally,
    get_file_systems,
    with_target_paths,
)
from lakeferry.queries.copying import PLAIN_TABLES, copy_files_verbatim
from lakeferry.sources import transfer
from lakeferry.sources.storage import list_files
from lakeferry.workspace import materialize
from tests.support import (
    count_rows_by_value,
    read_file_contents,
    run_sql,
    settings,
    to_sorted_tuples,
)

FILES = {
    "a.gz": b"only named like an archive",
    "p=a%2Fb/größe 1": bytes(range(256)),
    "p=2/q=#?/c": b"c",
}


@pytest.fixture
def source(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "source" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "source"


def plan_file_copies(spark, source, target):
    return materialize(with_target_paths(list_files(spark, str(source)), str(target)))


def test_copy_preserves_contents_and_names_and_records_checksums(
    spark, source, tmp_path
):
    manifest_df = copy_files(
        plan_file_copies(spark, source, tmp_path / "target"), f"{tmp_path}/manifest"
    )
    assert read_file_contents(tmp_path / "target") == FILES
    expected = sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in FILES.items()
    )
    assert (
        to_sorted_tuples(manifest_df, "file_path", "size_bytes", "checksum") == expected
    )


def test_resumed_copy_transfers_only_missing_and_changed_files(spark, source, tmp_path):
    target = Path(shutil.copytree(source, tmp_path / "target"))
    (target / "a.gz").unlink()
    (target / "p=2/q=#?/c").write_bytes(b"x")
    manifest_df = copy_files(
        plan_file_copies(spark, source, target), f"{tmp_path}/manifest"
    )
    assert to_sorted_tuples(manifest_df.filter("copied"), "file_path") == [
        ("a.gz",),
        ("p=2/q=#?/c",),
    ]
    assert read_file_contents(target) == FILES
    assert list(read_file_contents(tmp_path / "_replaced").values()) == [b"x"]


def test_failed_file_is_recorded_without_aborting_other_copies(spark, source, tmp_path):
    copy_plan_df = plan_file_copies(spark, source, tmp_path / "target")
    (source / "a.gz").unlink()
    manifest_df = copy_files(copy_plan_df, f"{tmp_path}/manifest")
    assert to_sorted_tuples(
        manifest_df.filter("error IS NOT NULL"), "file_path", "copied"
    ) == [("a.gz", False)]
    assert read_file_contents(tmp_path / "target") == read_file_contents(source)


def test_unsupported_uri_scheme_records_an_error_per_file(spark, source, tmp_path):
    copy_plan_df = plan_file_copies(spark, source, tmp_path).withColumn(
        "target_path", lit("unknown://host/file")
    )
    assert copy_files(copy_plan_df, f"{tmp_path}/manifest").filter(
        "error LIKE 'ArrowInvalid%'"
    ).count() == len(FILES)


def test_file_systems_use_account_credentials_from_session_conf(spark):
    # These are dummy keys, not real credentials.
    account_keys = {
        f"fs.azure.account.key.{account}.example.net": f"key-{account}"
        for account in ("one", "two")
    }
    with settings(spark, account_keys), mock.patch.object(
        transfer.fs, "AzureFileSystem"
    ) as mock_azure_fs:
        _, path = get_file_systems(spark).locate("abfss://raw@two.example.net/a b")
    assert (path, mock_azure_fs.call_args) == (
        "raw/a b",
        mock.call("two", account_key="key-two"),
    )


def test_file_with_checksum_mismatch_is_not_committed(source, tmp_path, monkeypatch):
    original_checksum = transfer._checksum
    monkeypatch.setattr(
        transfer,
        "_checksum",
        lambda file_system, path, sink=None: original_checksum(file_system, path),
    )
    with pytest.raises(OSError, match="read back with other content"):
        transfer.copy_file(
            transfer.FileSystemCache({}),
            f"file:{source}/a.gz",
            f"file:{tmp_path}/target/a.gz",
            "",
        )
    assert read_file_contents(tmp_path / "target") == {}


def test_verbatim_copy_counts_and_verifies_multiple_tables(spark, data_root, tmp_path):
    lake_dir = data_root / "sf0.001"
    report_df = copy_files_verbatim(spark, str(lake_dir), output=str(tmp_path))

    def build_expected_row(table_name):
        row_count = run_sql(lake_dir, f"SELECT count(*) FROM {table_name}")[0][
            0
        ].as_py()
        return (
            table_name,
            1,
            (lake_dir / f"{table_name}.parquet").stat().st_size,
            0,
            0,
            row_count,
        )

    assert to_sorted_tuples(report_df) == sorted(map(build_expected_row, PLAIN_TABLES))
    assert read_file_contents(tmp_path / "tables/orders") == {
        "orders.parquet": (lake_dir / "orders.parquet").read_bytes()
    }


def test_verbatim_copy_preserves_relative_paths_in_table_directories(spark, tmp_path):
    source_df = spark.range(10).withColumn("part", col("id") % 2).coalesce(1)
    source_df.write.partitionBy("part").parquet(f"{tmp_path}/lake/two words.parquet")
    source_df.limit(0).write.parquet(f"{tmp_path}/lake/empty.parquet")
    report_df = copy_files_verbatim(
        spark, f"{tmp_path}/lake", ["two words", "empty"], output=f"{tmp_path}/copy"
    )
    assert to_sorted_tuples(
        report_df, "table_name", "files_copied", "target_count"
    ) == [("empty", 1, 0), ("two words", 2, 10)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/copy/tables/two words")
    ) == to_sorted_tuples(source_df)


def test_incremental_copy_syncs_only_changed_partitions_and_keeps_target_readable(
    spark, tmp_path
):
    source_dir = f"{tmp_path}/source"
    target_dir = f"{tmp_path}/target"

    def write_partition(day, row_count):
        spark.range(row_count).coalesce(1).write.mode("overwrite").parquet(
            f"{source_dir}/day={day}"
        )

    for day in (1, 2, 3):
        write_partition(day, 2)
    assert (
        copy_incrementally(list_files(spark, source_dir), target_dir).files_copied == 3
    )
    (unchanged_file,) = Path(target_dir).glob("day=2/*")
    original_mtime_ns = unchanged_file.stat().st_mtime_ns

    shutil.rmtree(f"{source_dir}/day=1")
    write_partition(3, 5)
    write_partition(4, 1)
    result = copy_incrementally(list_files(spark, source_dir), target_dir)
    assert to_sorted_tuples(result.partitions, "partition_folder", "change") == [
        ("day=1", "removed"),
        ("day=2", "unchanged"),
        ("day=3", "rewritten"),
        ("day=4", "added"),
    ]
    assert (result.files_kept, result.files_copied, result.files_removed) == (1, 2, 2)
    assert unchanged_file.stat().st_mtime_ns == original_mtime_ns
    assert len(read_file_contents(tmp_path / "_replaced")) == 2

    rerun_result = copy_incrementally(list_files(spark, source_dir), target_dir)
    assert (rerun_result.files_copied, rerun_result.files_removed) == (0, 0)
    assert count_rows_by_value(spark.read.parquet(target_dir)) == count_rows_by_value(
        spark.read.parquet(source_dir)
    )


def test_incremental_copy_restores_missing_file_archives_extra_file_and_preserves_nested_copy(
    spark, source, tmp_path
):
    target = tmp_path / "target"
    copy_incrementally(list_files(spark, str(source)), target)
    (target / "a.gz").rename(target / "foreign")
    shutil.copytree(source, target / "nested")
    result = copy_incrementally(list_files(spark, str(source)), target)
    assert (
        result.files_copied,
        result.files_removed,
        (target / "foreign").exists(),
    ) == (1, 1, False)
    assert (
        FILES.items() <= read_file_contents(target).items()
        and read_file_contents(target / "nested") == FILES
    )
