"""Tests for merging out-of-order, replayed and partially committed batches into stored tables."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from lakeferry.operators.catch_up import RecordStateStore, get_latest_changes
from lakeferry.operators.progress import TableStatusStore
from tests.support import (
    SimulatedCrash,
    timestamp_at,
    count_rows_by_value,
    create_df,
    get_executed_plan,
    settings,
    stop_before_publishing,
    to_sorted_tuples,
)


def make_change(record_id, day, change_type="update", amount=None):
    amount = None if amount is None else Decimal(amount)
    return {
        "record_id": record_id,
        "ingested_at": timestamp_at(days=day),
        "change_type": change_type,
        "amount": amount,
    }


def make_attempt(attempt_id, status):
    return {
        "attempt_id": attempt_id,
        "run_time": timestamp_at(days=attempt_id),
        "status": status,
    }


def test_merge_applies_latest_change_per_record(spark, tmp_path):
    store = RecordStateStore(spark, str(tmp_path))
    batches = {
        "bulk": [
            make_change(1, 0, amount=10),
            make_change(2, 5, "delete"),
            make_change(3, 0, "delete"),
            make_change(None, 0),
        ],
        "later": [
            make_change(1, 0, amount=11),
            make_change(2, 1, amount=20),
            make_change(3, 1, None, 30),
            make_change(4, 1, amount=40),
        ],
        "tie": [make_change(4, 1, "delete"), make_change(1, 0)],
    }
    for batch_name in ("bulk", "later", "bulk", "tie"):
        store.merge(create_df(spark, "lake_rows", *batches[batch_name]), batch_name)
    assert to_sorted_tuples(store.read(), "record_id", "amount") == [(1, 11), (3, 30)]
    assert store.quarantine.read().count() == 1

    assert to_sorted_tuples(
        spark.read.parquet(*store.settle().inputFiles()), "record_id", "amount"
    ) == [(1, 11), (3, 30)]


def test_crash_during_merge_leaves_records_unchanged(spark, tmp_path):
    store = RecordStateStore(spark, str(tmp_path))
    store.merge(create_df(spark, "lake_rows", make_change(1, 0, amount=10)), "bulk")
    incremental_df = create_df(
        spark, "lake_rows", make_change(1, 1, amount=11), make_change(None, 1)
    )
    with stop_before_publishing("records"), pytest.raises(SimulatedCrash):
        store.merge(incremental_df, "later")
    assert to_sorted_tuples(store.read(), "amount") == [(10,)]

    store.merge(incremental_df, "later")
    assert to_sorted_tuples(store.read(), "amount") == [(11,)]
    assert store.quarantine.read().count() == 1


def test_batch_is_read_once_and_skipped_on_replay(spark, tmp_path):
    batch_df = create_df(
        spark, "lake_rows", make_change(1, 0), make_change(1, 1), make_change(None, 0)
    )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = spark.createDataFrame(
        batch_df.rdd.map(lambda row: rows_read.add(1) or row), batch_df.schema
    )
    store = RecordStateStore(spark, str(tmp_path))
    for _ in range(2):
        store.merge(instrumented_df, "bulk")
        assert rows_read.value == 3


@pytest.mark.parametrize(
    "record_ids",
    [[], [1], [None], [1, 2, None]],
    ids=["empty", "keyed", "keyless", "mixed"],
)
def test_merge_keeps_latest_changes_and_quarantines_all_null_key_rows(
    spark, tmp_path, record_ids
):
    changes = [
        make_change(record_id, day, None)
        | {"table_location": location, "payload": payload}
        for record_id in record_ids
        for day in (0, 1, 1)
        for location in ("src", None)
        for payload in (None, "", "text")
    ]
    batch_df = create_df(spark, "lake_rows", *changes)
    store = RecordStateStore(spark, str(tmp_path))
    store.merge(batch_df, "bulk")
    assert (
        store.records.read().dtypes == store.quarantine.read().dtypes == batch_df.dtypes
    )
    assert count_rows_by_value(store.records.read()) == count_rows_by_value(
        get_latest_changes(batch_df.filter("record_id IS NOT NULL"))
    )
    assert count_rows_by_value(store.quarantine.read()) == count_rows_by_value(
        batch_df.filter("record_id IS NULL")
    )


def test_quarantine_is_committed_before_records(spark, tmp_path):
    store = RecordStateStore(spark, str(tmp_path))
    batch_df = create_df(spark, "lake_rows", make_change(1, 0), make_change(None, 0))
    with stop_before_publishing("quarantine"), pytest.raises(SimulatedCrash):
        store.merge(batch_df, "bulk")
    assert store.records.count_batches() == store.quarantine.count_batches() == 0

    store.merge(batch_df, "bulk")
    assert store.records.read().count() == store.quarantine.read().count() == 1


def test_hot_and_null_keys_do_not_skew_partitions(spark):
    changes_df = create_df(
        spark, "lake_rows", *[make_change(1, 0), make_change(None, 0)] * 200
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        latest_df = get_latest_changes(changes_df, keep_keyless=True)
        assert re.search(
            r"(?s)Exchange.*WindowGroupLimit.*Partial", get_executed_plan(latest_df)
        )
        partition_sizes = [
            size
            for _, size in latest_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 201 and max(partition_sizes) < 100


def test_late_and_overlapping_batches_count_each_attempt_once(spark, tmp_path):
    store = TableStatusStore(spark, str(tmp_path))
    columns = ("status", "last_attempt_id", "attempts", "failures", "target_location")
    store.merge(create_df(spark, "copy_outcomes", make_attempt(3, "uncloned")))
    late_batch_df = create_df(
        spark,
        "copy_outcomes",
        make_attempt(1, "uncloned"),
        make_attempt(2, "cloned"),
        make_attempt(3, "uncloned"),
    )
    with stop_before_publishing("statuses"), pytest.raises(SimulatedCrash):
        store.merge(late_batch_df)
    assert to_sorted_tuples(store.read(), *columns) == [("uncloned", 3, 1, 1, None)]

    for _ in range(2):
        store.merge(late_batch_df)
        assert to_sorted_tuples(store.read(), *columns) == [
            ("uncloned", 3, 3, 2, "dst")
        ]
