"""Analyze the causes and duration of copy failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    shiftright,
    struct,
    try_divide,
    when,
)

from lakeferry.functions.failure_rules import (
    CLEAR_TARGET,
    REPAIR_SOURCE,
    get_remedy,
    match_repair_rule,
    error_signature,
)
from lakeferry.functions.values import null_if_empty
from lakeferry.operators.attempts import (
    attempt_order,
    deduplicate_attempts,
    failed,
    succeeded,
)
from lakeferry.operators.timelines import with_running_aggregates
from lakeferry.workspace import materialize

# A table's attempts within one launch are scanned in blocks of at most 2^16 IDs.
ATTEMPT_BLOCK_BITS = 16


def classify_failures(outcomes: DataFrame) -> DataFrame:
    """Return the matching rule, remedy and object to repair for each failed attempt, without shuffling error text."""
    remedy = col("remedy")
    remedy_object = when(remedy == REPAIR_SOURCE, col("full_name")).when(
        remedy == CLEAR_TARGET, null_if_empty("target_location")
    )
    failures_with_rule = outcomes.filter(failed()).withColumn(
        "rule", match_repair_rule("error_reason")
    )
    return deduplicate_attempts(
        failures_with_rule.withColumn("remedy", get_remedy("rule")),
        "full_name",
        "rule",
        "remedy",
        remedy_object.alias("remedy_object"),
    )


def summarize_failure_signatures(outcomes: DataFrame) -> DataFrame:
    """Count failed attempts and affected tables per error signature, with its first and last occurrence."""
    attempts = deduplicate_attempts(
        outcomes.filter(failed()),
        "full_name",
        "run_time",
        error_signature("error_reason").alias("signature"),
    )
    return attempts.groupBy("signature").agg(
        count("*").alias("failures"),
        count_distinct("full_name").alias("tables"),
        F.min("run_time").alias("first_seen"),
        F.max("run_time").alias("last_seen"),
        F.min("attempt_id").alias("example_attempt"),
    )


def find_failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive failures, with the time of the attempt that ended each one.

    Uses gaps-and-islands grouping: a streak and the attempt that ends it have the same number of prior recoveries.
    """
    attempts = deduplicate_attempts(
        outcomes,
        "full_name",
        "run_time",
        failed().alias("failed"),
        (~failed()).cast("int").alias("recoveries"),
    )
    with_recovery_counts = _running_sum_per_table(attempts, "recoveries")
    is_failure = col("failed")
    failure_time = when(is_failure, col("run_time"))
    return (
        with_recovery_counts.groupBy(
            "full_name", (col("recoveries") - (~is_failure).cast("int")).alias("streak")
        )
        .agg(
            min_by("attempt_id", when(is_failure, attempt_order())).alias(
                "first_attempt_id"
            ),
            count_if(is_failure).alias("failures"),
            F.min(failure_time).alias("first_failed"),
            F.max(failure_time).alias("last_failed"),
            F.max(when(~is_failure, col("run_time"))).alias("recovered_at"),
        )
        .filter(col("failures") > 0)
        .select(
            "first_attempt_id",
            "full_name",
            "failures",
            "first_failed",
            "last_failed",
            "recovered_at",
        )
    )


def compute_retry_stats(outcomes: DataFrame) -> DataFrame:
    """Compute, per error signature, how often the table was retried and how often that retry succeeded."""
    attempts = deduplicate_attempts(
        outcomes,
        "full_name",
        "run_time",
        when(failed(), error_signature("error_reason")).alias("signature"),
        succeeded().alias("succeeded"),
        lit(1).alias("position"),
    )
    numbered_attempts = materialize(_running_sum_per_table(attempts, "position"))
    next_attempts = numbered_attempts.select(
        "full_name", (col("position") - 1).alias("position"), "succeeded"
    )
    return (
        numbered_attempts.filter(isnotnull("signature"))
        .drop("succeeded")
        .join(next_attempts, ["full_name", "position"], "left")
        .groupBy("signature")
        .agg(
            count("*").alias("failures"),
            count("succeeded").alias("retried"),
            count_if("succeeded").alias("recovered"),
        )
        .withColumn("recovery_rate", try_divide("recovered", "retried"))
    )


def _running_sum_per_table(attempts: DataFrame, column: str) -> DataFrame:
    block = struct("run_time", shiftright("attempt_id", ATTEMPT_BLOCK_BITS))
    return with_running_aggregates(
        attempts, ["full_name"], ["run_time", "attempt_id"], block, sums=[column]
    )
