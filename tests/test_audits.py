"""Tests for how runs overwrite and append to the cloned and uncloned audit tables."""

import pytest

from lakeferry.operators.audits import AuditStore, build_audit_rows
from tests.support import (
    SimulatedCrash,
    create_df,
    stop_before_publishing,
    to_sorted_tuples,
)


@pytest.fixture
def audits(spark, tmp_path):
    return AuditStore(spark, str(tmp_path))


def rows(spark, *attempts):
    records = (
        dict(zip(("attempt_id", "db_name", "status"), attempt)) for attempt in attempts
    )
    return build_audit_rows(create_df(spark, "copy_outcomes", *records))


def read_attempt_ids(audits):
    return [
        attempt_id for (attempt_id,) in to_sorted_tuples(audits.read(), "attempt_id")
    ]


def test_audit_tables_are_empty_before_first_write(audits):
    assert audits.read().isEmpty()
    assert audits.failures("d").isEmpty()


def test_history_deduplicates_attempts_and_quarantines_unknown_statuses(
    spark, audits, tmp_path
):
    first_batch_df = rows(
        spark,
        (1, "a", "cloned"),
        (1, "a", "cloned"),
        (2, "b", "uncloned"),
        (3, "a", "Cloned"),
    )
    for batch_df in (first_batch_df, first_batch_df, rows(spark, (4, "a", "cloned"))):
        audits.keep(batch_df)
    assert read_attempt_ids(audits) == [1, 2, 4]
    assert to_sorted_tuples(audits.quarantine.read(), "attempt_id", "status") == [
        (3, "Cloned")
    ]
    assert set(audits.read_audit("uncloned").columns) - set(
        audits.read_audit("cloned").columns
    ) == {"error_reason"}
    assert {folder.name for folder in tmp_path.glob("uncloned/data/*/*")} == {
        "by_db_name=b"
    }


def test_full_run_overwrites_only_database_partitions_in_its_input(spark, audits):
    audits.record_run(
        rows(spark, (1, "a", "cloned"), (2, "a", "uncloned"), (3, "A", "cloned")),
        is_rerun=False,
    )
    unchanged_files = {
        file for file in audits.read().inputFiles() if "db_name=A" in file
    }
    audits.record_run(rows(spark, (4, "a", "cloned")), is_rerun=False)
    assert read_attempt_ids(audits) == [2, 3, 4]
    assert unchanged_files and unchanged_files <= set(audits.read().inputFiles())


def test_rerun_is_idempotent_when_retried_after_crash(spark, audits):
    audits.record_run(
        rows(spark, (1, "a", "cloned"), (2, "a", "uncloned")), is_rerun=False
    )
    rerun_df = rows(spark, (3, "a", "cloned"), (4, "a", "uncloned"))
    with stop_before_publishing("uncloned"), pytest.raises(SimulatedCrash):
        audits.record_run(rerun_df, is_rerun=True)
    assert read_attempt_ids(audits) == [1, 2, 3]

    audits.record_run(rerun_df, is_rerun=True)
    assert read_attempt_ids(audits) == [1, 3, 4]


def test_concurrent_updates_preserve_rows_from_both_writers(
    spark, audits, tmp_path, monkeypatch
):
    table = audits.tables["cloned"].versions
    original_stage = table.stage
    concurrent_runs = [rows(spark, (2, "b", "cloned"))]

    def stage_after_concurrent_write(*args):
        if concurrent_runs:
            AuditStore(spark, str(tmp_path)).record_run(
                concurrent_runs.pop(), is_rerun=False
            )
        return original_stage(*args)

    monkeypatch.setattr(table, "stage", stage_after_concurrent_write)
    audits.record_run(rows(spark, (1, "a", "cloned")), is_rerun=False)
    assert read_attempt_ids(audits) == [1, 2]


def test_large_history_is_partitioned_by_database_but_not_scanned_per_partition(
    spark, audits, tmp_path
):
    history_df = rows(
        spark,
        *((attempt_id, f"db{attempt_id // 2}", "cloned") for attempt_id in range(500)),
    )
    audits.keep(history_df)
    assert len(list(tmp_path.glob("cloned/data/*/by_db_name=*"))) == 250
    assert not [file for file in audits.read().inputFiles() if "by_db_name=" in file]

    audits.keep(history_df)
    assert to_sorted_tuples(
        audits.read(), "attempt_id", "run_time"
    ) == to_sorted_tuples(history_df, "attempt_id", "run_time")
