"""Test that readers see a consistent table snapshot despite failed or concurrent writes."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import assert_true, col

from lakeferry.operators import upserts
from lakeferry.operators.file_copy import write_folders
from lakeferry.operators.upserts import BucketedTable, PartitionedTable, replace_by_key
from lakeferry.sources import versioned
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.literals import local_rows
from lakeferry.sources.storage import escape_glob
from lakeferry.sources.versioned import VersionedTable, WriteConflict, retry_on_conflict
from tests.support import scanned_paths, settings, to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "a [table] 50%")


def create_key_value_df(spark, *pairs):
    return local_rows(
        spark,
        [{"key": key, "value": value} for key, value in pairs],
        "key string, value int",
    )


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert VersionedTable(spark, table.folder).read().count() == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(create_key_value_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(spark.range(1))
    assert to_sorted_tuples(snapshot_df) == [("a", 1)]
    assert to_sorted_tuples(table.read()) == [(0,)]
    assert len(table.unused_folders()) == 1


def test_publishing_from_stale_version_raises_write_conflict(spark, table):
    base_version = table.current()
    staged = table.stage(create_key_value_df(spark, ("slow", 1)))
    VersionedTable(spark, table.folder).replace(create_key_value_df(spark, ("fast", 2)))
    with pytest.raises(WriteConflict):
        table.publish(staged, after=base_version)
    assert to_sorted_tuples(table.read()) == [("fast", 2)]


def test_conflicts_are_retried_twenty_times(monkeypatch):
    monkeypatch.setattr(versioned.time, "sleep", lambda seconds: None)
    calls = []

    def update():
        calls.append(None)
        raise WriteConflict

    with pytest.raises(WriteConflict):
        retry_on_conflict(update)
    assert len(calls) == 1 + 20


def test_string_partition_values_round_trip_with_table_and_parquet_readers(
    spark, table
):
    keys = [
        "007",
        "7",
        "1e3",
        "nw",
        "NW",
        "a/b=c",
        "50%",
        "%41",
        " ",
        "",
        None,
        "null",
        "öst",
        "*",
        "a\nb",
    ]
    keys += [versioned.NULL_FOLDER, versioned.PARTITION_ESCAPE_PREFIX]
    df = create_key_value_df(spark, *((key, i) for i, key in enumerate(keys)))
    table.replace(df, ["key"])
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(df)
    assert to_sorted_tuples(
        spark.read.parquet(escape_glob(table.path(table.current().name))),
        "key",
        "value",
    ) == to_sorted_tuples(df)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    partitioned_table = PartitionedTable(spark, table.folder, "key")
    partitioned_table.update(
        create_key_value_df(spark, ("a* +%41", 1), ("ab", 2), ("", 3), ("007", 4))
    )
    files_before = set(partitioned_table.read().inputFiles())
    partitioned_table.update(create_key_value_df(spark, ("ab", 20), ("", 30)))
    partitioned_table.update(create_key_value_df(spark, ("c", 50)))
    assert to_sorted_tuples(partitioned_table.read()) == [
        ("", 30),
        ("007", 4),
        ("a* +%41", 1),
        ("ab", 20),
        ("c", 50),
    ]
    assert len(files_before & set(partitioned_table.read().inputFiles())) == 2


def test_many_partitions_are_updated_and_read_without_per_partition_scan_paths(
    spark, table
):
    partitioned_table = PartitionedTable(spark, table.folder, "key")
    with scanned_paths() as paths:
        partitioned_table.update(
            create_key_value_df(spark, *((str(key), 1) for key in range(300)))
        )
        partitioned_table.update(
            create_key_value_df(spark, *((str(key), 2) for key in range(250))),
            lambda existing_df, new_df: existing_df.union(new_df),
        )
        partitioned_table.update(create_key_value_df(spark, ("0", 3)))
        assert to_sorted_tuples(partitioned_table.read().groupBy("value").count()) == [
            (1, 299),
            (2, 249),
            (3, 1),
        ]
    assert not [path for path in paths if "by_key=" in path]


def test_task_io_and_spark_io_use_compatible_partition_layouts(spark, tmp_path):
    keys = ["007", "a/b=c", "a* +%41", " ", "", None, "öst", "a\nb", "{[^]}\\'\"#:?"]
    keys += [versioned.NULL_FOLDER, versioned.PARTITION_ESCAPE_PREFIX]
    df = create_key_value_df(spark, *((key, i) for i, key in enumerate(keys)))
    for write_threshold, read_threshold in ("0", "100"), ("100", "0"):
        partitioned_table = PartitionedTable(spark, tmp_path / write_threshold, "key")
        with settings(spark, {"spark.lakeferry.maxListedFolders": write_threshold}):
            partitioned_table.update(df)
        with settings(spark, {"spark.lakeferry.maxListedFolders": read_threshold}):
            assert (
                to_sorted_tuples(partitioned_table.read())
                == to_sorted_tuples(partitioned_table.versions.read())
                == to_sorted_tuples(df)
            )
            assert to_sorted_tuples(
                partitioned_table.read(create_key_value_df(spark, ("", 0)))
            ) == [("", 4)]
    task_folders, spark_folders = (
        {folder.name for folder in tmp_path.glob(f"{name}/data/*/*")}
        for name in ("0", "100")
    )
    assert task_folders == spark_folders


def test_task_partition_writes_are_idempotent(spark, tmp_path):
    df = create_key_value_df(spark, ("a", 1), ("a", 1), ("b", 2))
    for _ in range(2):
        write_folders(df, "key", f"file:{tmp_path}").collect()
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "key", "value"
    ) == to_sorted_tuples(df)


def test_read_fails_when_partition_file_is_missing(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, tmp_path, "key")
    with settings(spark, {"spark.lakeferry.maxListedFolders": "0"}):
        partitioned_table.update(create_key_value_df(spark, ("a", 1), ("b", 2)))
        next(tmp_path.glob("data/*/by_key=a/*.parquet")).unlink()
        with pytest.raises(OSError, match="by_key=a has no files"):
            partitioned_table.read()


def test_hadoop_only_filesystem_supports_partitions_above_listing_threshold(
    spark, tmp_path
):
    viewfs_conf = {
        "fs.viewfs.mounttable.mounted.link./t": f"file://{tmp_path}",
        "spark.lakeferry.maxListedFolders": "0",
    }
    with settings(spark, viewfs_conf):
        partitioned_table = PartitionedTable(spark, "viewfs://mounted/t/table", "key")
        partitioned_table.update(create_key_value_df(spark, ("a", 1), ("b", 2)))
        partitioned_table.update(create_key_value_df(spark, ("b", 3)))
        assert to_sorted_tuples(partitioned_table.read()) == [("a", 1), ("b", 3)]


def test_hadoop_only_filesystem_is_scanned_in_batches_of_partitions(
    spark, tmp_path, monkeypatch
):
    keys = [
        "007",
        "a/b=c",
        "a* +%41",
        " ",
        "",
        None,
        "öst",
        "𝄞",
        "a\nb",
        "\x7f",
        "{[^]}\\'\"#:?",
    ]
    keys += [versioned.NULL_FOLDER, versioned.PARTITION_ESCAPE_PREFIX]
    df = create_key_value_df(
        spark, *((key, i) for i, key in enumerate(keys)), ("007", 0)
    )
    viewfs_conf = {
        "fs.viewfs.mounttable.grouped.link./t": f"file://{tmp_path}",
        "spark.lakeferry.maxListedFolders": "2",
    }
    monkeypatch.setattr(upserts, "FOLDERS_PER_SCAN", 5, raising=False)
    with settings(spark, viewfs_conf):
        partitioned_table = PartitionedTable(spark, "viewfs://grouped/t/table", "key")
        partitioned_table.update(df)
        with mock.patch.object(
            DataFrameReader,
            "parquet",
            autospec=True,
            side_effect=DataFrameReader.parquet,
        ) as parquet_spy:
            result_df = partitioned_table.read()
        assert to_sorted_tuples(result_df) == to_sorted_tuples(df)
        assert not [file for file in result_df.inputFiles() if "by_key=" in file]
    folders_per_scan = [
        sum("by_key=" in path for path in call.args[1:])
        for call in parquet_spy.call_args_list
    ]
    assert list(filter(None, folders_per_scan)) == [5, 5, 3]


def test_named_batch_append_is_idempotent_after_intervening_batches(spark, table):
    batch_names = ["first", "a/b: c", *map(str, range(5))]
    for batch_name in [*batch_names, *batch_names[:2]]:
        BatchTable(spark, table.folder).append(
            create_key_value_df(spark, (batch_name, 1)), batch_name
        )
    assert to_sorted_tuples(BatchTable(spark, table.folder).read()) == sorted(
        (name, 1) for name in batch_names
    )


def test_upsert_reads_and_rewrites_only_affected_bucket(spark, table):
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        bucketed_table = BucketedTable(spark, table.folder, ["key"])
    bucketed_table.upsert(
        create_key_value_df(spark, *((str(key), 1) for key in range(500))),
        replace_by_key("key"),
    )
    files_before = set(bucketed_table.read().inputFiles())

    bucketed_table = BucketedTable(spark, table.folder, ["key"])
    batch = bucketed_table.upsert(
        create_key_value_df(spark, ("7", 3)), replace_by_key("key")
    )
    assert (
        len(bucketed_table.read(batch).inputFiles())
        == len(files_before - set(bucketed_table.read().inputFiles()))
        == 1
    )
    assert len(files_before) == 6
    assert to_sorted_tuples(bucketed_table.read().groupBy("value").count()) == [
        (1, 499),
        (3, 1),
    ]
