"""Jobs that train models on launch history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.models.error_families import MAX_PHRASE_WORDS, cluster_errors
from lakeferry.models.forecasts import train_copy_time_model, train_failure_risk_model
from lakeferry.queries.defaults import START_OF_APRIL, resolve_output_folder
from lakeferry.sources.lake import Lake


def copy_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = START_OF_APRIL,
    output: str | None = None,
) -> DataFrame:
    """Train and save a copy duration model, and return its predictions for copies since ``cutoff``."""
    lake = Lake(spark, data_dir)
    return train_copy_time_model(
        lake.outcomes,
        lake.log,
        cutoff,
        resolve_output_folder(spark, output, "copy-time"),
    )


def copy_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = START_OF_APRIL,
    output: str | None = None,
) -> DataFrame:
    """Train and save a copy failure model, and return its risk scores for attempts since ``cutoff``."""
    lake = Lake(spark, data_dir)
    return train_failure_risk_model(
        lake.outcomes,
        lake.log,
        cutoff,
        resolve_output_folder(spark, output, "failure-risk"),
    )


def failure_clusters(
    spark: SparkSession, data_dir: str, max_phrase_words: int = MAX_PHRASE_WORDS
) -> DataFrame:
    """Cluster errors that match no repair rule and suggest a phrase for a new rule per cluster."""
    return cluster_errors(Lake(spark, data_dir).outcomes, max_phrase_words)
