"""File-level copy operators that transfer files byte for byte and skip unchanged ones."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.functions.locations import child_path, parent_folder, quarantine_path
from lakeferry.functions.values import ColumnOrName, null_if_empty, sum_or_zero
from lakeferry.operators.skew import salted_join
from lakeferry.session import get_shuffle_partitions
from lakeferry.sources import transfer
from lakeferry.sources.storage import (
    Storage,
    get_hadoop_settings,
    list_files,
    escape_glob,
)
from lakeferry.sources.transfer import (
    ACCESS_SETTINGS,
    FileSystemCache,
    run_timed_action,
    copy_file,
    list_folder,
    move_file,
    read_files,
    group_consecutive_by_key,
    write_hidden_file,
)
from lakeferry.sources.versioned import NULL_FOLDER, VersionedTable
from lakeferry.workspace import materialize_with_metrics, write_table

cloudpickle.register_pickle_by_value(transfer)

ATTEMPT_COLUMNS = "error string, seconds double"
FILE_IDENTITY_COLUMNS = ["file_path", "size_bytes", "modified_at"]

# Characters that are percent-encoded in partition folder names.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class FileCopyError(OSError):
    """Raised when some of a table's files could not be copied or quarantined."""


@dataclass(frozen=True)
class IncrementalCopy:
    """Result of an incremental copy. ``partitions`` lists each old or new ``partition_folder`` and its ``change``."""

    partitions: DataFrame
    files_kept: int
    files_copied: int
    files_removed: int


def get_file_systems(spark: SparkSession) -> FileSystemCache:
    """Return a file system cache that lets tasks access storage with the session's credentials."""
    return FileSystemCache(get_hadoop_settings(spark, ACCESS_SETTINGS))


def is_accessible_from_executors(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can open the fully qualified ``folder``.

    Arrow supports fewer file systems and authentication methods than Hadoop.
    """
    return (
        "error" not in run_timed_action(list_folder, get_file_systems(spark), folder)[0]
    )


def run_on_executors(
    df: DataFrame, action: Callable, arg_columns: Sequence[str], *result_columns: str
) -> DataFrame:
    """Call a ``transfer`` action with each row's ``arg_columns`` and append its output as ``result_columns``.

    Failures are recorded in ``error`` and the duration in ``seconds``. Rows are repartitioned by ``arg_columns`` so a
    large table's files do not end up in one task. Materialize the result: every evaluation reruns the actions.
    """
    spark = df.sparkSession
    result_schema = StructType.fromDDL(", ".join([*result_columns, ATTEMPT_COLUMNS]))
    fs_cache = get_file_systems(spark)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            calls = enumerate(zip(*(batch[name].to_pylist() for name in arg_columns)))
            row_indices, records = zip(
                *(
                    (i, record)
                    for i, args in calls
                    for record in run_timed_action(action, fs_cache, *args)
                )
            )
            results = pa.RecordBatch.from_pylist(list(records), arrow_schema)
            yield pa.record_batch(
                batch.take(list(row_indices)).columns + results.columns,
                batch.schema.names + result_schema.names,
            )

    repartitioned = df.repartition(get_shuffle_partitions(spark), *arg_columns)
    return repartitioned.mapInArrow(
        process_batches, StructType([*df.schema, *result_schema]).toNullable()
    )


def read_folders(
    folders: DataFrame,
    schema: StructType,
    name_contains: str = "",
    *,
    required: bool = False,
) -> DataFrame:
    """Read the Parquet files in each fully qualified ``folder`` and append the other columns of ``folders``.

    Spark's built-in reader holds the whole file index on the driver. Here the listing is a DataFrame, and tasks do
    both the listing and the reading. Only files whose name includes ``name_contains`` are read. A folder with no
    matching files is an error only if ``required`` is set.
    """
    spark = folders.sparkSession
    schema = schema.toNullable()
    fs_cache = get_file_systems(spark)
    arrow_schema = to_arrow_schema(schema)

    def list_matching_files(fs_cache: FileSystemCache, folder: str) -> list[dict]:
        try:
            matches = [
                file
                for file in list_folder(fs_cache, folder)
                if name_contains in file["name"]
            ]
        except NotADirectoryError:
            matches = []
        if required and not matches:
            raise FileNotFoundError(f"{folder} has no files")
        return matches

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (paths, *extra_columns), names = (
                batch.columns,
                arrow_schema.names + batch.schema.names[1:],
            )
            for columns, path_indices in read_files(
                fs_cache, paths.to_pylist(), arrow_schema
            ):
                yield pa.record_batch(
                    columns + [column.take(path_indices) for column in extra_columns],
                    names,
                )

    files, metrics = materialize_with_metrics(
        run_on_executors(folders, list_matching_files, ["folder"], "name string"),
        error=F.min("error"),
    )
    if metrics["error"]:
        raise OSError(f"A folder could not be read: {metrics['error']}")
    extra_schema = folders.drop("folder").schema.toNullable()
    paths = files.where(isnotnull("name")).select(
        child_path("folder", "name").alias("_path"), *extra_schema.names
    )
    return paths.repartition(get_shuffle_partitions(spark), "_path").mapInArrow(
        read_batches, StructType([*schema, *extra_schema])
    )


def write_folders(df: DataFrame, partition_col: str, root: str) -> DataFrame:
    """Write ``df`` to a new, fully qualified ``root``, partitioned by the string column ``partition_col``.

    Intended for thousands of small partitions, which Spark's built-in writer initializes slowly and commits
    sequentially. Each file is named after its task's partition ID and only becomes visible once complete, so task
    retries create no duplicates.

    Returns each file's partition value and ``folder``. The caller must materialize the result.
    """
    result_schema = StructType().add(partition_col, "string").add("folder", "string")
    fs_cache = get_file_systems(df.sparkSession)
    arrow_schema = to_arrow_schema(result_schema)

    def write_partition_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_name = f"part-{TaskContext.get().partitionId():05}.parquet"
        for value, partition_data in group_consecutive_by_key(batches, partition_col):
            folder = f"{partition_col}=" + PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value or NULL_FOLDER
            )
            (temp_file,) = write_hidden_file(
                fs_cache, f"{root}/{folder}", partition_data
            )
            move_file(
                fs_cache,
                f"{root}/{folder}/{temp_file['name']}",
                f"{root}/{folder}/{file_name}",
            )
            yield {partition_col: value, "folder": folder}

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(files), arrow_schema)
            for files in batched(write_partition_files(batches), 1000)
        )

    return df.sortWithinPartitions(partition_col).mapInArrow(
        write_batches, result_schema
    )


def get_partition_folders(df: DataFrame, partition_col: str) -> DataFrame:
    """Return each distinct value of the string column ``partition_col`` with its partition ``folder`` name."""

    def escape_character(character: Column) -> Column:
        encoded = format_string("%%%02X", F.ascii(character))
        return when(
            character.rlike(PARTITION_ESCAPE_PATTERN.pattern), encoded
        ).otherwise(character)

    characters = split(coalesce(null_if_empty(partition_col), lit(NULL_FOLDER)), "")
    folder = concat(
        lit(f"{partition_col}="),
        array_join(transform(characters, escape_character), ""),
    )
    return df.select(partition_col).distinct().withColumn("folder", folder)


def with_target_paths(
    files: DataFrame, target_folder: str, relative_path: ColumnOrName = "file_path"
) -> DataFrame:
    """Add ``target_path`` to the output of ``list_files``, preserving each file's relative path by default.

    Also adds ``aside_path``, the quarantine location for a file that must be moved out of ``target_path``.
    """
    root = lit(Storage(files.sparkSession, target_folder).qualified(target_folder))
    quarantine_location = quarantine_path(root, relative_path, uuid.uuid4().hex)
    return files.withColumns(
        {
            "target_path": child_path(root, relative_path),
            "aside_path": quarantine_location,
        }
    )


def copy_files(files: DataFrame, manifest_folder: str) -> DataFrame:
    """Copy the files from ``with_target_paths`` on the executors, then write and return the manifest.

    A single job handles the files of any number of tables. Targets whose content already matches are skipped, so
    job and task retries are idempotent. The manifest adds ``checksum``, ``target_checksum``, ``copied`` and, for
    failed files, ``error``.
    """
    return write_table(_run_file_copies(files), manifest_folder)


def copy_parquet_tables(files: DataFrame, folder: str) -> DataFrame:
    """Copy the listed files of each ``table_name`` to ``folder/tables/<table_name>`` and return per-table metrics.

    A second pass verifies the copy by comparing every file with its source again, and should transfer nothing.
    Target row counts come from the Parquet footers, in a single scan across all tables.
    """
    spark = files.sparkSession
    tables_root = f"{folder}/tables"
    files_with_targets = with_target_paths(
        files, tables_root, child_path("table_name", "file_path")
    )
    copy_manifest = copy_files(
        files_with_targets, f"{folder}/manifests/{uuid.uuid4().hex}"
    )
    verification_manifest = copy_files(
        copy_manifest.select(*files_with_targets.columns),
        f"{folder}/manifests/{uuid.uuid4().hex}",
    )

    copy_metrics = copy_manifest.groupBy("table_name").agg(
        count_if("copied").alias("files_copied"),
        sum_or_zero(when(col("copied"), col("size_bytes"))).alias("bytes_copied"),
    )
    verification_metrics = verification_manifest.groupBy("table_name").agg(
        (count("*") - count_if(col("checksum") == col("target_checksum"))).alias(
            "mismatched_files"
        ),
        count_if("copied").alias("second_pass_files"),
    )
    target_df = (
        spark.read.schema(StructType())
        .option("recursiveFileLookup", True)
        .parquet(escape_glob(tables_root))
    )
    row_counts = (
        target_df.groupBy(col("_metadata.file_path").alias("object_uri"))
        .count()
        .join(list_files(spark, tables_root), "object_uri")
        .groupBy(substring_index("file_path", "/", 1).alias("table_name"))
        .agg(F.sum("count").alias("target_count"))
    )
    return (
        copy_metrics.join(verification_metrics, "table_name")
        .join(row_counts, "table_name", "left")
        .fillna(0)
    )


def copy_incrementally(files: DataFrame, target_folder: str) -> IncrementalCopy:
    """Sync ``target_folder`` with ``files``, a table's ``list_files`` output, transferring only what changed.

    A file is kept if the previous copy's file list has it with the same size and modification time, and it still
    exists in the target. Other files in the table's old or new partition folders are quarantined next to the target.
    The target therefore remains a plain table, though readers may see a mix of old and new files during an update.
    Rerunning completes an interrupted sync.
    """
    spark = files.sparkSession
    target_folder = str(target_folder)
    file_list_table = get_file_list_table(spark, target_folder)
    previous_files = (
        file_list_table.read() if file_list_table.current().exists else files.limit(0)
    )
    target_files = (
        list_files(spark, target_folder)
        if file_list_table.storage.exists(target_folder)
        else files.limit(0)
    )
    # Ignore other folders in the target: they may hold the copy of a table nested under this one.
    partition_folders = (
        files.select(_partition_folder())
        .union(previous_files.select(_partition_folder()))
        .distinct()
    )
    target_files = salted_join(
        target_files.select("*", _partition_folder()),
        partition_folders,
        ["partition_folder"],
        "left_semi",
    )
    change_type = (
        when(isnull("object_path"), "removed")
        .when(col("is_known") & (col("size_bytes") == col("present_bytes")), "kept")
        .otherwise("copied")
    )
    plan, metrics = materialize_with_metrics(
        files.join(
            previous_files.select(*FILE_IDENTITY_COLUMNS, lit(True).alias("is_known")),
            FILE_IDENTITY_COLUMNS,
            "left",
        )
        .join(
            target_files.select("file_path", col("size_bytes").alias("present_bytes")),
            "file_path",
            "full",
        )
        .withColumn("change", change_type),
        **{
            f"files_{name}": count_if(col("change") == name)
            for name in ("kept", "copied", "removed")
        },
    )
    files_with_targets = with_target_paths(plan, target_folder)
    if metrics["files_copied"]:
        _run_or_raise(_run_file_copies(files_with_targets.where("change = 'copied'")))
    if metrics["files_removed"]:
        _run_or_raise(
            run_on_executors(
                files_with_targets.where("change = 'removed'"),
                move_file,
                ["target_path", "aside_path"],
            )
        )
    file_list_table.replace(
        plan.where("change <> 'removed'").select(*FILE_IDENTITY_COLUMNS), **metrics
    )
    return IncrementalCopy(_classify_partition_changes(plan), **metrics)


def get_file_list_table(spark: SparkSession, target_folder: str) -> VersionedTable:
    """Return the table of the last copy's source files and metrics. Readers of the target ignore its folder."""
    return VersionedTable(spark, f"{target_folder}/_copied_files")


def _run_file_copies(files: DataFrame) -> DataFrame:
    path_columns = ["object_path", "target_path", "aside_path"]
    results = run_on_executors(
        files,
        copy_file,
        path_columns,
        "checksum string, target_checksum string, copied boolean",
    )
    return results.fillna({"copied": False})


def _run_or_raise(actions: DataFrame) -> None:
    _, failures = materialize_with_metrics(
        actions, files=count("error"), first=F.min("error")
    )
    if failures["files"]:
        raise FileCopyError(
            f"{failures['files']} files failed, one of them with {failures['first']}"
        )


def _classify_partition_changes(plan: DataFrame) -> DataFrame:
    """Classify each partition folder as added, removed, rewritten or unchanged.

    An unpartitioned table counts as a single partition.
    """
    change_type = (
        when(count("present_bytes") == 0, "added")
        .when(count("object_path") == 0, "removed")
        .when(bool_and(col("change") == "kept"), "unchanged")
        .otherwise("rewritten")
    )
    return plan.groupBy(_partition_folder()).agg(change_type.alias("change"))


def _partition_folder() -> Column:
    return coalesce(parent_folder("file_path"), lit("")).alias("partition_folder")
