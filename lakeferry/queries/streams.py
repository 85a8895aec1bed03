"""Streaming jobs that replay the lake's stored feeds from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakeferry.queries import terms
from lakeferry.queries.defaults import FILLED_CONTAINER, NEW_CONTAINER
from lakeferry.sources.feeds import replay_as_stream
from lakeferry.sources.lake import Lake
from lakeferry.streaming.commits import FileArrivals, FileMirror, WriteBursts
from lakeferry.streaming.outcomes import FailureRates, RetryQueue
from lakeferry.streaming.row_copy import RowCopy
from lakeferry.workspace import new_scratch_folder


def stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rows to a date-partitioned target, stopping and restarting once, then summarize the output."""
    feed = replay_as_stream(Lake(spark, data_dir), "lake_rows", order="ingested_at")
    job = RowCopy(
        spark,
        new_scratch_folder(spark, "stream-copy"),
        feed.schema,
        partition_by=["load_date"],
    )
    job.pause_after(1, feed)
    return (
        job.catch_up(feed)
        .groupBy("table_location")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("amount_sum"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


STREAM_COPY_SQL = """
SELECT table_location, count(*) AS row_count, sum(amount)::DECIMAL(28, 4) AS amount_sum,
    max(ingested_at) AS last_ingested_at
FROM lake_rows GROUP BY table_location
"""


def stream_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the queue of tables to retry, handling late, duplicate and out-of-order outcomes."""
    job = RetryQueue(spark, new_scratch_folder(spark, "retry-queue"))
    return job.catch_up(replay_as_stream(Lake(spark, data_dir), "copy_outcomes"))


STREAM_RETRY_QUEUE_SQL = f"""
WITH {terms.ATTEMPTS_CTE}
SELECT full_name, count(*) AS open_failures, min(run_time) AS failing_since,
    last(attempt_id ORDER BY run_time, attempt_id) AS last_attempt_id,
    last(error_reason ORDER BY run_time, attempt_id) AS error_reason
FROM attempts f
WHERE status = 'uncloned' AND NOT EXISTS (
    FROM attempts s WHERE s.status = 'cloned' AND s.full_name = f.full_name
        AND (s.run_time > f.run_time OR s.run_time = f.run_time AND s.attempt_id > f.attempt_id))
GROUP BY full_name
"""


def stream_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates per storage account over one-hour sliding windows to detect throttling or lost access."""
    job = FailureRates(spark, new_scratch_folder(spark, "failure-rates"))
    return job.catch_up(replay_as_stream(Lake(spark, data_dir), "copy_outcomes"))


STREAM_FAILURE_RATE_SQL = rf"""
WITH {terms.ATTEMPTS_CTE},
periods AS (
    SELECT to_timestamp((epoch_us(started_at) // 1800000000 - unnest([0, 1])) * 1800) AS period_start,
        regexp_extract(source_location, '^[^@]*@([^.]*)\.', 1) AS account, status
    FROM attempts
)
SELECT period_start, account, count(*) AS attempts, count(*) FILTER (status = 'uncloned') AS failures,
    failures / count(*) AS failure_rate
FROM periods GROUP BY period_start, account
"""


def stream_file_mirror(
    spark: SparkSession, data_dir: str, target_container: str = NEW_CONTAINER
) -> DataFrame:
    """The files that the target container must hold, kept by following the commit feed."""
    job = FileMirror(spark, new_scratch_folder(spark, "file-mirror"), target_container)
    return job.catch_up(replay_as_stream(Lake(spark, data_dir), "file_log"))


STREAM_FILE_MIRROR_SQL = f"""
WITH {terms.LIVE_FILES_CTE}
SELECT table_location, file_path, commit_version, size_bytes,
    {terms.target_location_sql("table_location", "'unified'")} || '/' || file_path AS target_path
FROM live WHERE {terms.is_mappable_sql("table_location")}
"""


def stream_write_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source table's writes into bursts, so copies and cutovers can be scheduled between them."""
    job = WriteBursts(spark, new_scratch_folder(spark, "write-bursts"))
    return job.catch_up(replay_as_stream(Lake(spark, data_dir), "file_log"))


STREAM_WRITE_BURSTS_SQL = """
WITH marked AS (
    SELECT *, epoch_us(committed_at) - lag(epoch_us(committed_at)) OVER history > 1800000000 AS after_pause
    FROM (SELECT DISTINCT * FROM file_log) WINDOW history AS (PARTITION BY table_location ORDER BY committed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY table_location ORDER BY committed_at) AS burst
    FROM marked
)
SELECT table_location, min(committed_at) AS burst_start, max(committed_at) AS burst_end,
    count(DISTINCT commit_version) AS commits, count(*) FILTER (entry_type = 'add') AS files_added,
    coalesce(sum(size_bytes) FILTER (entry_type = 'add'), 0)::BIGINT AS bytes_added
FROM numbered GROUP BY table_location, burst
"""


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, target_container: str = FILLED_CONTAINER
) -> DataFrame:
    """When each committed file appeared in the target container; null if it did not within a week."""
    lake = Lake(spark, data_dir)
    job = FileArrivals(
        spark, new_scratch_folder(spark, "file-arrivals"), target_container
    )
    return job.catch_up(
        replay_as_stream(lake, "file_log"), replay_as_stream(lake, "storage_listing")
    )


STREAM_FILE_ARRIVALS_SQL = f"""
WITH added AS (
    SELECT DISTINCT table_location, commit_version, file_path, committed_at,
        {terms.target_location_sql("table_location", "'central-lake'")} || '/' || file_path AS target_path
    FROM file_log WHERE entry_type = 'add' AND target_path IS NOT NULL
)
SELECT table_location, commit_version, file_path, committed_at, modified_at AS arrived_at,
    (epoch_us(modified_at) - epoch_us(committed_at)) // 1000000 AS lag_seconds
FROM added LEFT JOIN storage_listing
    ON object_path = target_path AND modified_at BETWEEN committed_at AND committed_at + INTERVAL 168 HOURS
"""
