"""Streaming jobs on the outcome feed: the table retry queue and failure rates per storage account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.operators.attempts import attempt_order, failed, latest_value, succeeded
from lakeferry.operators.skew import lookup_join, with_group_aggregates
from lakeferry.operators.upserts import (
    BucketedTable,
    latest_per_key,
    merge_with_resolver,
)
from lakeferry.sources.batches import BatchTable
from lakeferry.streaming.job import StreamJob

RATE_WINDOW_DURATION = "1 hour"
RATE_SLIDE_DURATION = "30 minutes"


def unsettled_attempts(attempts: DataFrame) -> DataFrame:
    """Return each table's latest success and subsequent failures, the only state needed to merge new attempts."""
    last_success = F.max(when(succeeded(), attempt_order())).alias("last_success")
    return (
        with_group_aggregates(attempts, ["full_name"], last_success)
        .filter(isnull("last_success") | (attempt_order() >= col("last_success")))
        .select(*attempts.columns)
        .distinct()
    )


class RetryQueue(StreamJob):
    """Tracks the tables whose latest attempts all failed.

    A late-arriving success can resolve any number of a table's failures, so all open failures must be retained.
    They are stored as rows rather than as one state value per table, so a table with millions of failures
    cannot exhaust a task's memory. Each micro-batch reads only the buckets of the tables it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.attempts = BucketedTable(spark, f"{folder}/attempts", ["full_name"])
        self.queue = BatchTable(spark, f"{folder}/queue")

    def writer(self, outcomes: DataFrame) -> DataStreamWriter:
        attempts = outcomes.filter(succeeded() | failed())
        columns = ("attempt_id", "run_time", "full_name", "status", "error_reason")
        return attempts.select(*columns).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the queue entry for each table in the batch. Tables with no open failures are dequeued."""
        batch_df = self.attempts.upsert(
            batch_df.distinct(), merge_with_resolver(unsettled_attempts)
        )
        affected_attempts = lookup_join(
            self.attempts.read(batch_df),
            batch_df.select("full_name").distinct(),
            ["full_name"],
        )
        entries = (
            unsettled_attempts(affected_attempts)
            .groupBy("full_name")
            .agg(
                count_if(failed()).alias("open_failures"),
                F.min(when(failed(), col("run_time"))).alias("failing_since"),
                latest_value("attempt_id").alias("last_attempt_id"),
                latest_value("error_reason").alias("error_reason"),
            )
        )
        self.queue.append(entries.withColumn("batch_id", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        entries = latest_per_key(["full_name"], "batch_id")(self.queue.read())
        return entries.filter(col("open_failures") > 0).drop("batch_id")


class FailureRates(StreamJob):
    """Counts attempts and failures per storage account in sliding windows. Each batch writes its updated windows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rates = BatchTable(spark, f"{folder}/rates")

    def writer(self, outcomes: DataFrame) -> DataStreamWriter:
        account = regexp_extract("source_location", r"\A[^@]*@([^.]*)\.", 1).alias(
            "account"
        )
        windowed_rates = (
            outcomes.select("attempt_id", "started_at", "status", account)
            .dropDuplicates(["attempt_id"])
            .groupBy(
                window("started_at", RATE_WINDOW_DURATION, RATE_SLIDE_DURATION),
                "account",
            )
            .agg(count("*").alias("attempts"), count_if(failed()).alias("failures"))
            .select(
                col("window.start").alias("period_start"),
                "account",
                "attempts",
                "failures",
            )
            .withColumn("failure_rate", col("failures") / col("attempts"))
        )
        return windowed_rates.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.append(batch_df, batch_id, always_compute=True)

    def read(self) -> DataFrame:
        return latest_per_key(["period_start", "account"], "attempts")(
            self.rates.read()
        )
