"""Migration progress per table, per day and per business group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    sequence,
    when,
)

from lakeferry.functions.naming import is_eligible
from lakeferry.functions.values import utc_day
from lakeferry.operators.attempts import (
    deduplicate_attempts,
    failed,
    latest_value,
    made_copy,
)
from lakeferry.operators.scope import get_database_owners
from lakeferry.operators.skew import lookup_join
from lakeferry.operators.upserts import (
    BucketedTable,
    replace_by_key,
    merge_with_resolver,
)

STATUS_INPUT_COLUMNS = ("full_name", "run_time", "status", "target_location")


def compute_table_statuses(outcomes: DataFrame) -> DataFrame:
    """Return each table's latest status, attempt and failure counts, and most recent copy."""
    return (
        deduplicate_attempts(outcomes, *STATUS_INPUT_COLUMNS)
        .groupBy("full_name")
        .agg(
            latest_value("status").alias("status"),
            latest_value("attempt_id").alias("last_attempt_id"),
            count("*").alias("attempts"),
            count_if(failed()).alias("failures"),
            latest_value("run_time", among=made_copy()).alias("copied_run_time"),
            latest_value("target_location", among=made_copy()).alias("target_location"),
        )
    )


class TableStatusStore:
    """Persisted ``compute_table_statuses`` output that tolerates out-of-order, replayed or overlapping batches.

    Counts are not additive across batches that may contain duplicate attempts. The store therefore also keeps a
    narrow ledger of attempts and recomputes the statuses of each batch's tables from it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ledger = BucketedTable(spark, f"{folder}/attempts", ["full_name"])
        self.statuses = BucketedTable(spark, f"{folder}/statuses", ["full_name"])

    def merge(self, outcomes: DataFrame) -> None:
        batch = self.ledger.upsert(
            deduplicate_attempts(outcomes, *STATUS_INPUT_COLUMNS),
            merge_with_resolver(DataFrame.distinct),
        )
        history = lookup_join(
            self.ledger.read(batch),
            batch.select("full_name").distinct(),
            ["full_name"],
            "left_semi",
        )
        self.statuses.upsert(
            compute_table_statuses(history), replace_by_key("full_name")
        )

    def read(self) -> DataFrame:
        return self.statuses.read()


def compute_daily_progress(outcomes: DataFrame) -> DataFrame:
    """Count attempts, copied tables and failing tables for each UTC day from the first attempt to the last.

    A table affects the running totals only on days when its state changes. Both windows run over calendar days,
    so their size does not grow with data volume.
    """
    attempts = deduplicate_attempts(
        outcomes,
        "full_name",
        "run_time",
        failed().cast("int").alias("failing"),
        made_copy().cast("int").alias("copied"),
    )
    daily_table_stats = attempts.groupBy(
        "full_name", utc_day("run_time").alias("day")
    ).agg(
        count("*").alias("attempts"),
        F.max("copied").alias("copied"),
        latest_value("failing").alias("failing"),
    )
    table_window = Window.partitionBy("full_name").orderBy("day")
    state_changes = daily_table_stats.select(
        "day",
        "attempts",
        ((col("copied") == 1) & (F.sum("copied").over(table_window) == 1)).alias(
            "first_copy"
        ),
        (col("failing") - lag("failing", 1, 0).over(table_window)).alias(
            "more_failing"
        ),
    )
    daily_totals = state_changes.groupBy("day").agg(
        F.sum("attempts").alias("attempts"),
        count_if("first_copy").alias("newly_copied"),
        F.sum("more_failing").alias("more_failing"),
    )
    day_window = Window.orderBy("day")
    running_totals = daily_totals.withColumns(
        {
            "copied_so_far": F.sum("newly_copied").over(day_window),
            "failing": F.sum("more_failing").over(day_window),
            "quiet_until": coalesce(date_sub(lead("day").over(day_window), 1), "day"),
        }
    )
    is_active_day = col("run_day") == col("day")
    return running_totals.withColumn(
        "run_day", explode(sequence("day", "quiet_until"))
    ).select(
        "run_day",
        *(
            when(is_active_day, col(name)).otherwise(0).alias(name)
            for name in ("attempts", "newly_copied")
        ),
        "copied_so_far",
        "failing",
    )


def compute_group_progress(
    scope: DataFrame,
    suffix_set: str,
    databases: DataFrame,
    tables: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Count the tables that were copied, attempted but not copied, or never attempted per business group in scope.

    Counts are pre-aggregated per database, so a database with many owners is aggregated once and reused for each.
    """
    attempted_tables = outcomes.groupBy("full_name").agg(
        bool_or(made_copy()).alias("is_copied")
    )
    count_exprs = {
        "tables": count("*"),
        "copied": count_if("is_copied"),
        "tried": count_if(~col("is_copied")),
        "untouched": count_if(isnull("is_copied")),
    }
    per_database = (
        tables.filter(is_eligible())
        .join(attempted_tables, "full_name", "left")
        .groupBy("db_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    per_group = (
        get_database_owners(scope, suffix_set)
        .join(databases.select("db_name"), "db_name")
        .join(per_database, "db_name", "left")
        .groupBy("business_group_id")
        .agg(
            count("*").alias("databases"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )
    return (
        scope.select("business_group_id")
        .distinct()
        .join(per_group, "business_group_id", "left")
        .fillna(0)
    )
