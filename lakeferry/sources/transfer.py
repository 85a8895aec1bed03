"""Executor-side file operations: list, read, copy, write and move.

Files are streamed in chunks through Arrow's file systems (local, HDFS, S3, GCS, Azure), so any size is supported. New
files use a hidden temporary name until they are complete, and replaced files are backed up rather than deleted.
This module has no ``lakeferry`` imports and is shipped with the tasks, so executors do not need the package installed.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

CHUNK_BYTES = 8 * 1024 * 1024
ROW_GROUP_BYTES = 64 * 1024 * 1024
BATCH_ROWS = 4096

# For small files, dictionary encoding and statistics cost time and save no space. For tiny files, so does compression.
SMALL_BYTES = 64 * 1024
SMALL_FILE_OPTIONS = {"use_dictionary": False, "write_statistics": False}
TINY_BYTES = 4096
TINY_FILE_OPTIONS = SMALL_FILE_OPTIONS | {"compression": "none"}

# Arrow options mapped to their Hadoop config keys. Azure keys may be suffixed with the storage account's host.
AZURE_OPTIONS = {
    "account_key": "fs.azure.account.key",
    "sas_token": "fs.azure.sas.fixed.token",
    "client_id": "fs.azure.account.oauth2.client.id",
    "client_secret": "fs.azure.account.oauth2.client.secret",
    "tenant_id": "fs.azure.account.oauth2.client.endpoint",
}
S3_OPTIONS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}
ACCESS_SETTINGS = (
    "^("
    + "|".join(map(re.escape, [*AZURE_OPTIONS.values(), *S3_OPTIONS.values()]))
    + ")"
)


class FileSystemCache:
    """Cache of Arrow file systems, using credentials from the Hadoop ``settings`` or else Arrow's defaults."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = dict(settings)
        self._opened: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified Hadoop path (not percent-encoded, unlike a URI) to a file system and a path within it."""
        scheme, authority, subpath = re.fullmatch(
            r"([\w+.-]+):(?://([^/]*))?(/.*)", path, re.DOTALL
        ).groups("")
        if (scheme, authority) not in self._opened:
            self._opened[scheme, authority] = self._open(scheme, authority)
        filesystem, root = self._opened[scheme, authority]
        return filesystem, root.rstrip("/") + subpath

    def _open(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        container, _, host = authority.partition("@")
        if scheme in ("abfs", "abfss") and (
            options := self._options(AZURE_OPTIONS, f".{host}")
        ):
            if "tenant_id" in options:
                options["tenant_id"] = options["tenant_id"].split("/")[3]
            return fs.AzureFileSystem(host.partition(".")[0], **options), container
        if scheme == "s3a" and (options := self._options(S3_OPTIONS)):
            return fs.S3FileSystem(**options), authority
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        )

    def _options(self, names: Mapping[str, str], suffix: str = "") -> dict[str, str]:
        options = {
            option: self._settings.get(key + suffix, self._settings.get(key))
            for option, key in names.items()
        }
        return {option: value for option, value in options.items() if value}


def run_timed_action(action: Callable[..., list[dict]], *args: object) -> list[dict]:
    """Run ``action`` and return its records, or one ``error`` record, adding elapsed ``seconds`` to the first."""
    start_time = time.monotonic()
    try:
        first, *rest = action(*args) or [{}]
    except Exception as error:
        first, rest = {"error": f"{type(error).__name__}: {error}"}, []
    return [first | {"seconds": time.monotonic() - start_time}, *rest]


def list_folder(systems: FileSystemCache, folder: str) -> list[dict]:
    """Return the ``name`` of each file directly in ``folder``, skipping hidden files (``_`` or ``.`` prefix)."""
    filesystem, path = systems.locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [
        {"name": entry.base_name}
        for entry in entries
        if entry.is_file and entry.base_name[0] not in "_."
    ]


def copy_file(
    systems: FileSystemCache, source: str, target: str, aside: str
) -> list[dict]:
    """Copy a file unless the target is already identical. A target that differs is moved to the backup path ``aside``.

    The copy is renamed to its final path only after it has been read back and its checksum verified.
    """
    source_fs, source_path = systems.locate(source)
    target_fs, target_path = systems.locate(target)
    target_info = target_fs.get_file_info(target_path)
    if (
        target_info.is_file
        and target_info.size == source_fs.get_file_info(source_path).size
    ):
        checksum = _checksum(source_fs, source_path)
        existing_checksum = _checksum(target_fs, target_path)
        if checksum == existing_checksum:
            return [
                {
                    "checksum": checksum,
                    "target_checksum": existing_checksum,
                    "copied": False,
                }
            ]

    temp_path = _make_temp_path(target_fs, target_path.rpartition("/")[0])
    try:
        with target_fs.open_output_stream(temp_path, compression=None) as sink:
            checksum = _checksum(source_fs, source_path, sink)
        written_checksum = _checksum(target_fs, temp_path)
        if written_checksum != checksum:
            raise OSError(f"The copy of {source} was read back with other content")
        if target_info.is_file:
            move_file(systems, target, aside)
        target_fs.move(temp_path, target_path)
    finally:
        if target_fs.get_file_info(temp_path).is_file:
            target_fs.delete_file(temp_path)
    return [{"checksum": checksum, "target_checksum": written_checksum, "copied": True}]


def move_file(systems: FileSystemCache, source: str, target: str) -> list[dict]:
    """Move a file within its file system unless ``target`` already exists, making task retries idempotent."""
    filesystem, source_path = systems.locate(source)
    _, target_path = systems.locate(target)
    if not filesystem.get_file_info(target_path).is_file:
        filesystem.create_dir(target_path.rpartition("/")[0])
        filesystem.move(source_path, target_path)
    return []


def group_consecutive_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str | None, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``key``, yielding each key value with batches of the remaining columns."""

    def iter_slices() -> Iterator[tuple[str | None, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            data_batch = batch.drop_columns(key)
            run_ends = runs.run_ends.to_pylist()
            for value, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield value, data_batch.slice(start, end - start)

    for value, group in groupby(iter_slices(), lambda run: run[0]):
        yield value, (data_batch for _, data_batch in group)


def write_hidden_file(
    systems: FileSystemCache, folder: str, batches: Iterator[pa.RecordBatch]
) -> list[dict]:
    """Write one or more batches to a hidden Parquet file in ``folder`` and return its ``name``."""
    filesystem, path = systems.locate(folder)
    temp_path = _make_temp_path(filesystem, path)
    row_groups = _iter_row_groups(batches)
    row_group, num_bytes = next(row_groups)
    options = (
        TINY_FILE_OPTIONS
        if num_bytes <= TINY_BYTES
        else SMALL_FILE_OPTIONS if num_bytes <= SMALL_BYTES else {}
    )
    with (
        filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=16 * TINY_BYTES
        ) as sink,
        pq.ParquetWriter(
            sink, row_group.schema, store_schema=False, **options
        ) as writer,
    ):
        writer.write_table(row_group)
        for row_group, _ in row_groups:
            writer.write_table(row_group)
    return [{"name": temp_path.rpartition("/")[2]}]


def ensure_file_copied(
    systems: FileSystemCache, source: str, target: str, count_rows: bool
) -> list[dict]:
    """Move the Parquet file ``source`` to ``target`` if needed, and optionally return its row count as ``rows``."""
    if source != target:
        move_file(systems, source, target)
    filesystem, path = systems.locate(target)
    return (
        [{"rows": pq.read_metadata(path, filesystem=filesystem).num_rows}]
        if count_rows
        else []
    )


def read_files(
    systems: FileSystemCache, paths: Iterable[str], schema: pa.Schema
) -> Iterator[tuple[list[pa.Array], np.ndarray]]:
    """Yield column batches from Parquet files, with each row's file index in ``paths``. Small files are coalesced."""
    batches = []
    file_indices = []
    num_rows = 0
    num_bytes = 0
    for file_index, path in enumerate(paths):
        for batch in _read_file(*systems.locate(path), schema.names):
            if batches and (
                num_rows >= BATCH_ROWS
                or num_bytes >= CHUNK_BYTES
                or batch.schema != batches[0].schema
            ):
                yield _combine_batches(batches, file_indices, schema)
                batches = []
                file_indices = []
                num_rows = 0
                num_bytes = 0
            batches.append(batch)
            file_indices.append(file_index)
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.get_total_buffer_size()
    if batches:
        yield _combine_batches(batches, file_indices, schema)


def _read_file(
    files: fs.FileSystem, path: str, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    with files.open_input_file(path) as source:
        # Fetch a small file in a single request instead of one for the footer and one per column.
        reader = (
            pa.BufferReader(source.read_buffer())
            if source.size() <= CHUNK_BYTES
            else source
        )
        parquet_file = pq.ParquetFile(
            reader, pre_buffer=False, coerce_int96_timestamp_unit="us"
        )
        if parquet_file.metadata.num_rows <= BATCH_ROWS:
            yield from parquet_file.read(columns, use_threads=False).to_batches()
        else:
            yield from parquet_file.iter_batches(
                BATCH_ROWS, columns=columns, use_threads=False
            )


def _combine_batches(
    group: list[pa.RecordBatch], file_indices: list[int], schema: pa.Schema
) -> tuple[list[pa.Array], np.ndarray]:
    """Concatenate batches and cast them to ``schema``, filling missing columns with nulls as Spark's reader does."""
    table = pa.Table.from_batches(group)
    arrays = {name: table[name].combine_chunks() for name in table.column_names}
    columns = [
        (
            arrays[f.name].cast(f.type)
            if f.name in arrays
            else pa.nulls(len(table), f.type)
        )
        for f in schema
    ]
    return columns, np.repeat(file_indices, [len(batch) for batch in group])


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, int]]:
    row_group, num_bytes = [], 0
    for batch in batches:
        if num_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(row_group), num_bytes
            row_group, num_bytes = [], 0
        row_group.append(batch)
        num_bytes += pa.ipc.get_record_batch_size(batch)
    yield pa.Table.from_batches(row_group), num_bytes


def _make_temp_path(files: fs.FileSystem, folder: str) -> str:
    files.create_dir(folder)
    return f"{folder}/.pending-{uuid.uuid4().hex}"


def _checksum(
    files: fs.FileSystem, path: str, sink: pa.NativeFile | None = None
) -> str:
    """Compute a file's SHA-256 checksum, also streaming its bytes to ``sink`` if given."""
    digest = hashlib.sha256()
    with files.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read_buffer(CHUNK_BYTES):
            digest.update(chunk)
            if sink is not None:
                sink.write(chunk)
    return digest.hexdigest()
