"""Test how tasks read and write individual Parquet files."""

import io
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry.sources import transfer


class ReadCountingFile(io.FileIO):
    requests = 0

    def read(self, size=-1):
        self.requests += 1
        return super().read(size)


def test_small_file_is_read_in_one_request_regardless_of_column_count(tmp_path):
    arrow_table = pa.table({f"column{i}": [i, None] for i in range(16)})
    pq.write_table(arrow_table, tmp_path / "small")
    file = ReadCountingFile(tmp_path / "small")
    filesystem = mock.Mock()
    filesystem_cache = mock.Mock()
    filesystem.open_input_file.return_value = pa.PythonFile(file, "r")
    filesystem_cache.locate.return_value = filesystem, "small"

    ((columns, _),) = transfer.read_files(
        filesystem_cache, ["small"], arrow_table.schema
    )
    assert pa.table(columns, schema=arrow_table.schema) == arrow_table
    assert file.requests == 1


@pytest.mark.parametrize("chunk_bytes", [1, transfer.CHUNK_BYTES])
@pytest.mark.parametrize(
    "count", [0, 1, transfer.BATCH_ROWS, 2 * transfer.BATCH_ROWS + 1]
)
@pytest.mark.parametrize("name", ["stored", "absent"])
def test_reads_all_rows_in_bounded_batches_for_any_file_size(
    tmp_path, monkeypatch, chunk_bytes, count, name
):
    monkeypatch.setattr(transfer, "CHUNK_BYTES", chunk_bytes)
    pq.write_table(
        pa.table({"stored": pa.array(range(count), pa.int64())}),
        tmp_path / "rows",
        row_group_size=1024,
    )

    results = transfer.read_files(
        transfer.FileSystemCache({}),
        [f"file:{tmp_path}/rows"],
        pa.schema({name: pa.int64()}),
    )
    batches = [column.to_pylist() for (column,), _ in results]
    assert sum(batches, []) == (
        list(range(count)) if name == "stored" else [None] * count
    )
    assert all(0 < len(batch) <= transfer.BATCH_ROWS for batch in batches)


@pytest.mark.parametrize(
    ("count", "is_large"), [(1, False), (1_000, False), (100_000, True)]
)
def test_only_large_files_use_dictionary_encoding_and_statistics(
    tmp_path, count, is_large
):
    arrow_table = pa.table({"name": [f"table{i}" for i in range(count)]})
    (hidden_file,) = transfer.write_hidden_file(
        transfer.FileSystemCache({}),
        f"file:{tmp_path}",
        iter(arrow_table.to_batches(500)),
    )

    parquet_file = pq.ParquetFile(tmp_path / hidden_file["name"])
    column_metadata = parquet_file.metadata.row_group(0).column(0)
    assert parquet_file.read() == arrow_table
    assert (
        column_metadata.has_dictionary_page == column_metadata.is_stats_set == is_large
    )
