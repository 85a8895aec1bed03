"""Tests that format conversion preserves valid records and quarantines malformed ones."""

import json

import pytest
from pyspark.sql.types import StructType

from lakeferry.operators import conversion
from lakeferry.operators.conversion import (
    CSV_DIALECT,
    ConversionResult,
    convert_table,
    read_records,
)
from lakeferry.sources.literals import local_rows
from lakeferry.sources.versioned import VersionedTable
from tests.support import to_sorted_tuples

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    'a,"b"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "\tpadded ",
    "#hash",
    "null",
    "\\N",
    "\x00",
    "\ufeffe\u0301📦",
    "x" * 100_000,
]

# Synthetic records with a non-numeric id.
MALFORMED_CONTENT_BY_FORMAT = {
    "csv": "id,text\nbroken,words\n",
    "json": '{"id": "broken", "text": "words"}\n',
}


class FileCountingTable(VersionedTable):
    """Records how many files are scanned to produce the DataFrame being staged."""

    def stage(self, df):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        self.files_read = (
            scan.metrics().apply("numFiles").value()
            if scan.metrics().contains("numFiles")
            else 0
        )
        return super().stage(df)


def write_records(path, file_format, ids):
    lines = [
        f"{record_id}," if file_format == "csv" else json.dumps({"id": record_id})
        for record_id in ids
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in ["id,text"] * (file_format == "csv") + lines)
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_preserves_edge_case_strings_and_quarantines_malformed_records(
    spark, tmp_path, file_format
):
    source_df = local_rows(
        spark,
        [{"id": n, "text": text} for n, text in enumerate(EDGE_CASE_STRINGS)],
        "id bigint, text string",
    )
    source = tmp_path / "source"
    source_df.write.format(file_format).options(
        **(CSV_DIALECT if file_format == "csv" else {})
    ).save(str(source))
    malformed_count = int(file_format in MALFORMED_CONTENT_BY_FORMAT)
    if malformed_count:
        (source / "misfit").write_text(MALFORMED_CONTENT_BY_FORMAT[file_format])

    target = VersionedTable(spark, tmp_path / "target")
    quarantine = VersionedTable(spark, tmp_path / "quarantine")
    result = convert_table(
        read_records(spark, str(source), file_format, source_df.schema),
        target,
        quarantine,
    )

    assert to_sorted_tuples(target.read()) == to_sorted_tuples(source_df)
    assert result == ConversionResult(
        len(EDGE_CASE_STRINGS) + malformed_count,
        len(EDGE_CASE_STRINGS),
        malformed_count,
    )
    for record in quarantine.read().collect():
        assert (
            record.raw_record.strip()
            == MALFORMED_CONTENT_BY_FORMAT[file_format].splitlines()[-1]
        )
        assert record.source_file.endswith("/source/misfit")


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("damaged_files", [0, 2])
def test_rescans_only_files_with_malformed_records(
    spark, tmp_path, monkeypatch, file_format, damaged_files
):
    # Use enough buckets to avoid hash collisions between files.
    monkeypatch.setattr(conversion, "FILE_BUCKETS", 2**31 - 1)
    for file_index in range(5):
        # The non-numeric id is a synthetic malformed value.
        ids = [file_index, "broken"] if file_index < damaged_files else [file_index]
        write_records(tmp_path / "source" / f"part-{file_index}", file_format, ids)
    records = read_records(
        spark,
        f"{tmp_path}/source",
        file_format,
        StructType.fromDDL("id bigint, text string"),
    )

    quarantine = FileCountingTable(spark, tmp_path / "quarantine")
    result = convert_table(
        records, VersionedTable(spark, tmp_path / "target"), quarantine
    )

    assert result == ConversionResult(5 + damaged_files, 5, damaged_files)
    assert quarantine.files_read == damaged_files


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("buckets", [1, conversion.FILE_BUCKETS])
def test_quarantines_duplicate_malformed_records_from_paths_with_special_characters(
    spark, tmp_path, monkeypatch, file_format, buckets
):
    monkeypatch.setattr(conversion, "FILE_BUCKETS", buckets)
    # The non-numeric ids are synthetic malformed values.
    ids_by_file = {
        "clean": [1, 1],
        "empty": [],
        "50% a+b#c": [2, "broken", "broken", 2],
        "it's [%20]": ["broken"],
    }
    for name, ids in ids_by_file.items():
        write_records(tmp_path / "old source" / name, file_format, ids)
    records = read_records(
        spark,
        f"{tmp_path}/old source",
        file_format,
        StructType.fromDDL("id bigint, text string"),
    )

    target = VersionedTable(spark, tmp_path / "target")
    quarantine = VersionedTable(spark, tmp_path / "quarantine")
    assert convert_table(records, target, quarantine) == ConversionResult(7, 4, 3)
    assert to_sorted_tuples(target.read()) == [
        (1, None),
        (1, None),
        (2, None),
        (2, None),
    ]
    assert to_sorted_tuples(
        quarantine.read().groupBy("source_file").count(), "count"
    ) == [(1,), (2,)]
