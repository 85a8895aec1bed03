"""Compare estimates and fingerprints with exact results, and check the side outputs of copy validation jobs."""

import math

import pytest
from pyspark.sql.functions import col
from lakeferry.queries import files, migration, planning, reconcile
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    run_sql,
    to_sorted_tuples,
    write_lake,
)

EXACT_KEYS_SQL = f"""
WITH {reconcile.CONTENTS}
SELECT full_name, count(DISTINCT record_id) FILTER (side = 'source') AS source_records,
    count(DISTINCT record_id) FILTER (side = 'target') AS target_records, count(DISTINCT record_id) AS union_records
FROM last_copies LEFT JOIN sided USING (full_name) GROUP BY full_name
"""
SORTED_SIZES_SQL = """
SELECT regexp_extract(object_path, '^abfss://[^/]*') AS root, list(size_bytes ORDER BY size_bytes) AS sizes
FROM storage_listing GROUP BY root
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def lake_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def altered_copy(spark, tmp_path):
    """Create a lake with one copied table, in which a duplicated source row was modified and another is intact."""
    records = [
        *[{"table_location": "src", "record_id": 1, "payload": "as sent"}] * 2,
        {"table_location": "dst", "record_id": 1, "payload": "changed"},
        *({"table_location": location, "record_id": 2} for location in ("src", "dst")),
    ]
    return write_lake(
        spark, tmp_path / "lake", copy_outcomes=[{"attempt_id": 1}], lake_rows=records
    )


def test_partition_fingerprints_match_iff_rows_match(spark, lake_dir):
    partitions = reconcile.reconcile_partitions(spark, lake_dir).toArrow()
    counts = partitions.drop_columns(["source_print", "target_print"])
    assert_matches_sql(counts, lake_dir, reconcile.PARTITION_COMPARISON_SQL)
    for partition in partitions.to_pylist():
        assert (partition["source_print"] == partition["target_print"]) == partition[
            "same_content"
        ]
        assert all(
            (partition[f"{side}_print"] is None) == (partition[f"{side}_rows"] == 0)
            for side in ("source", "target")
        )


def test_approx_distinct_counts_are_within_five_percent(spark, lake_dir):
    estimates = {
        row.full_name: row
        for row in reconcile.approx_distinct_records(spark, lake_dir).collect()
    }
    exact_counts = {
        row.pop("full_name"): row
        for row in run_sql(lake_dir, EXACT_KEYS_SQL).to_pylist()
    }
    assert estimates.keys() == exact_counts.keys()
    for full_name, counts in exact_counts.items():
        for column, count in counts.items():
            assert estimates[full_name][column] == pytest.approx(count, rel=0.05)


def test_file_size_percentiles_are_within_one_percent_rank_error(spark, lake_dir):
    estimates = {
        row.container_root: row
        for row in files.approx_file_sizes(spark, lake_dir).collect()
    }
    sizes_by_root = {
        row["root"]: row["sizes"]
        for row in run_sql(lake_dir, SORTED_SIZES_SQL).to_pylist()
    }
    assert estimates.keys() == sizes_by_root.keys()
    for root, sizes in sizes_by_root.items():
        assert (estimates[root].objects, estimates[root].total_bytes) == (
            len(sizes),
            sum(sizes),
        )
        for percent in (50, 90, 99):
            min_rank = (percent - 1) * len(sizes) // 100
            max_rank = math.ceil((percent + 1) * len(sizes) / 100)
            assert (
                estimates[root][f"p{percent}_bytes"]
                in sizes[max(min_rank - 1, 0) : max_rank]
            )


def test_worker_load_skew_is_bounded_by_largest_table(spark, sample_dir):
    assignments = planning.copy_worker_balance(spark, sample_dir).toArrow().to_pandas()
    for _, tables in assignments.groupby("db_name"):
        worker_loads = [
            tables.live_bytes[tables.worker == worker].sum() for worker in range(1, 9)
        ]
        assert max(worker_loads) - min(worker_loads) <= tables.live_bytes.max()


def test_unmatched_rows_are_written_in_full(spark, altered_copy, tmp_path):
    mismatches_df = reconcile.reconcile_rows(
        spark, altered_copy.folder, output=f"{tmp_path}/out"
    )
    assert to_sorted_tuples(mismatches_df) == [("db.t", 1, 2, 1, "altered")]
    unmatched_df = spark.read.parquet(f"{tmp_path}/out/leftover_rows")
    assert to_sorted_tuples(unmatched_df, "side", "occurrences", "payload") == [
        ("source", 2, "as sent"),
        ("target", 1, "changed"),
    ]


def test_repaired_manifest_excludes_only_missing_files(spark, tmp_path):
    log_entries = [
        {"file_path": name, "size_bytes": 5} for name in ("whole", "short", "lost")
    ]
    listing = [
        {"object_path": "src/whole", "size_bytes": 5},
        {"object_path": "src/short", "size_bytes": 2},
    ]
    lake = write_lake(
        spark, tmp_path / "lake", file_log=log_entries, storage_listing=listing
    )
    problems_df = files.missing_files(spark, lake.folder, output=f"{tmp_path}/out")
    assert to_sorted_tuples(problems_df, "file_path", "problem") == [
        ("lost", "missing"),
        ("short", "size_differs"),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/manifest"), "file_path"
    ) == [("short",), ("whole",)]


def test_snapshot_manifest_is_written_with_its_timestamp(spark, sample_dir, tmp_path):
    manifest_df = files.snapshot_manifest(
        spark, sample_dir, timestamp_at(days=3), output=str(tmp_path)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert (
        stored_df.where(col("snapshot_at") == timestamp_at(days=3)).count()
        == manifest_df.count()
        > 0
    )


def test_successes_and_failures_are_written_to_separate_reports(
    spark, sample_dir, tmp_path
):
    migration.migration_run_report(spark, sample_dir, output=str(tmp_path))
    for report, status in {"successes": "cloned", "failures": "uncloned"}.items():
        stored_df = spark.read.parquet(f"{tmp_path}/data/*/by_report={report}")
        assert to_sorted_tuples(stored_df.select("status").distinct()) == [(status,)]
