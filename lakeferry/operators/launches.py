"""Parameters, reports and totals for past launches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull, when

from lakeferry.functions import launch_config
from lakeferry.functions.naming import is_rerun_mode, get_suffix_set
from lakeferry.functions.values import micros_between, sum_or_zero
from lakeferry.operators.attempts import (
    deduplicate_attempts,
    failed,
    made_copy,
    succeeded,
)
from lakeferry.operators.scope import match_candidates
from lakeferry.operators.skew import salted_join


def parse_launch_parameters(launches: DataFrame) -> DataFrame:
    """Parse each launch's settings, run mode, suffix set and environment.

    A malformed configuration sets ``config_ok`` to false instead of raising.
    """
    entries = launch_config.parse_config_entries(
        launch_config.fill_missing_values("config_params")
    )
    return launches.withColumn("entries", entries).select(
        "run_time",
        isnotnull("entries").alias("config_ok"),
        *(
            launch_config.get_setting("entries", key).alias(name)
            for name, key in launch_config.SETTING_KEYS.items()
        ),
        when(is_rerun_mode("tables_to_clone"), "rerun")
        .otherwise("full")
        .alias("run_mode"),
        get_suffix_set("schema_name").alias("suffix_set"),
        launch_config.strip_non_letters("environment").alias("env_letters"),
    )


def build_launch_report(
    launches: DataFrame, outcomes: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return the outcome or audit rows that belong to one of ``launches`` and to a database in its scope.

    Scope is checked once per launch and database rather than per row.
    """
    join_keys = ["run_time", "run_date", "db_name"]
    parameters = launches.select(
        "run_time",
        "run_date",
        "type_of_data",
        get_suffix_set("schema_name").alias("suffix_set"),
    )
    in_scope_keys = (
        outcomes.select(*join_keys)
        .distinct()
        .join(parameters, ["run_time", "run_date"])
        .join(
            match_candidates(outcomes, scope), ["db_name", "type_of_data", "suffix_set"]
        )
    )
    return salted_join(
        outcomes, in_scope_keys.select(*join_keys), join_keys, "left_semi"
    )


def compute_launch_totals(outcomes: DataFrame) -> DataFrame:
    """Aggregate successes, failures, files copied and elapsed time by launch and database, with a per-launch rollup."""
    attempts = deduplicate_attempts(
        outcomes,
        "run_time",
        "db_name",
        "status",
        (succeeded() & ~made_copy()).alias("passed_over"),
        "files_copied",
        "started_at",
        "finished_at",
    )
    totals = attempts.groupingSets(
        [["run_time", "db_name"], ["run_time"]], "run_time", "db_name"
    ).agg(
        count_if(succeeded()).alias("cloned"),
        count_if(failed()).alias("uncloned"),
        count_if("passed_over").alias("not_copied"),
        sum_or_zero("files_copied").alias("files_copied"),
        micros_between(F.min("started_at"), F.max("finished_at")).alias(
            "elapsed_micros"
        ),
    )
    level = when(isnull("db_name"), "run").otherwise("database")
    return totals.select(level.alias("level"), "*").fillna({"db_name": ""})
