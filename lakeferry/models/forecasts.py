"""Predict the duration and failure risk of a planned copy.

Both models are generalized linear models trained on the output of ``with_features``. Fitting takes a few
passes over the training data, and model size is independent of the number of tables or hosts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
)

from lakeferry.functions.values import micros_between
from lakeferry.models.features import PRIOR_FAILURE_RATE, with_features
from lakeferry.operators.attempts import deduplicate_attempts, failed, made_copy
from lakeferry.sources.storage import Storage
from lakeferry.workspace import materialize, write_table

TIME_FEATURES = (
    "log_files",
    "log_bytes",
    "log_new_files",
    "log_new_bytes",
    "first_copy",
)
RISK_FEATURES = ("failure_rate", "failed_last_time", "log_files", "log_bytes")
PRIOR_SECONDS = 60.0

# Regularization strength in equivalent examples: it stabilizes small training sets and diminishes on large ones.
REGULARIZATION_EXAMPLES = 1.0


@dataclass(frozen=True)
class ModelLimits:
    """Hosts are hashed into ``host_slots`` buckets, and fitting stops after ``max_iterations`` if it has not converged.

    The natural log of a predicted duration in seconds is clipped to +/- ``max_log_seconds``.
    """

    host_slots: int = 128
    max_iterations: int = 10
    max_log_seconds: float = 20.0


def predict_seconds(
    model: PipelineModel, attempts: DataFrame, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Add ``predicted_seconds``, always positive and finite, to the output of ``with_features``."""
    log_seconds = greatest(
        least("prediction", lit(limits.max_log_seconds)), lit(-limits.max_log_seconds)
    )
    return model.transform(attempts).select(
        *attempts.columns, exp(log_seconds).alias("predicted_seconds")
    )


def predict_risk(model: PipelineModel, attempts: DataFrame) -> DataFrame:
    """Add ``risk``, the failure probability from 0 to 1, to the output of ``with_features``."""
    return model.transform(attempts).select(
        *attempts.columns, col("prediction").alias("risk")
    )


def load_model(folder: str) -> PipelineModel:
    """Load the model that ``train_copy_time_model`` or ``train_failure_risk_model`` saved in ``folder``."""
    return PipelineModel.load(f"{folder}/model")


def train_copy_time_model(
    outcomes: DataFrame,
    log: DataFrame,
    cutoff: datetime,
    folder: str,
    limits: ModelLimits = ModelLimits(),
) -> DataFrame:
    """Train on copies started before ``cutoff`` and return the held-out copies with predicted durations.

    Writes the model, the scored rows and ``metrics.json`` to ``folder``. The metrics are the mean absolute
    error in log seconds for the model and for a baseline that always predicts the training median.
    """
    seconds = micros_between("started_at", "finished_at") / 1e6
    train_df, test_df = _build_train_test_split(
        outcomes,
        log,
        made_copy() & (seconds > 0),
        seconds.alias("actual_seconds"),
        cutoff,
    )
    label = F.log("actual_seconds")
    model = _fit_model(
        train_df, label, TIME_FEATURES, "gaussian", math.log(PRIOR_SECONDS), limits
    )
    scored = _save_model_and_scores(
        model,
        predict_seconds(model, test_df, limits),
        ["actual_seconds", "predicted_seconds"],
        folder,
    )

    median = (
        train_df.select(percentile_approx("actual_seconds", 0.5)).first()[0]
        or PRIOR_SECONDS
    )
    metrics = scored.select(
        count("*").alias("examples"),
        avg(F.abs(label - F.log("predicted_seconds"))).alias("model_error"),
        avg(F.abs(label - math.log(median))).alias("baseline_error"),
    ).first()
    _write_metrics(scored, metrics.asDict(), folder)
    return scored


def train_failure_risk_model(
    outcomes: DataFrame,
    log: DataFrame,
    cutoff: datetime,
    folder: str,
    limits: ModelLimits = ModelLimits(),
) -> DataFrame:
    """Train on attempts started before ``cutoff`` and return the held-out attempts with their predicted risk.

    Only attempts with a target location are used. Writes the model, the scored rows and ``metrics.json``
    to ``folder``. The metrics report ROC AUC as ``rightly_ordered_pairs``, with ties counting as half.
    """
    train_df, test_df = _build_train_test_split(
        outcomes, log, col("target_location") != "", failed().alias("failed"), cutoff
    )
    label = col("failed").cast("double")
    model = _fit_model(
        train_df, label, RISK_FEATURES, "binomial", PRIOR_FAILURE_RATE, limits
    )
    scored = _save_model_and_scores(
        model, predict_risk(model, test_df), ["failed", "risk"], folder
    )

    example_count, failure_count = scored.select(count("*"), count_if("failed")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = (
        evaluator.evaluate(scored.withColumn("label", label))
        if 0 < failure_count < example_count
        else None
    )
    _write_metrics(
        scored,
        {
            "examples": example_count,
            "failures": failure_count,
            "rightly_ordered_pairs": auc,
        },
        folder,
    )
    return scored


def _build_train_test_split(
    outcomes: DataFrame,
    log: DataFrame,
    condition: Column,
    label: Column,
    cutoff: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Add features to the attempts matching ``condition`` and split them into train and test sets at ``cutoff``."""
    attempts = deduplicate_attempts(
        outcomes.filter(condition),
        "full_name",
        "source_location",
        "target_location",
        "started_at",
        label,
    )
    examples = materialize(with_features(attempts, outcomes, log))
    is_before_cutoff = col("started_at") < cutoff
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)


def _fit_model(
    train_df: DataFrame,
    label: Column,
    features: Sequence[str],
    family: str,
    prior: float,
    limits: ModelLimits,
) -> PipelineModel:
    """Fit a model of ``label``. Falls back to a constant: the label if it never varies, or ``prior`` with no data."""
    labelled = train_df.withColumn("label", label)
    example_count, min_label, max_label = labelled.select(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        constant = prior if min_label is None else min_label
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, DOUBLE({constant}) AS prediction FROM __THIS__"
                )
            ]
        )
    stages = [
        FeatureHasher(
            inputCols=["host"], outputCol="host_slots", numFeatures=limits.host_slots
        ),
        VectorAssembler(inputCols=[*features, "host_slots"], outputCol="features"),
        GeneralizedLinearRegression(
            family=family,
            regParam=REGULARIZATION_EXAMPLES / example_count,
            tol=1e-3,
            maxIter=limits.max_iterations,
        ),
    ]
    return Pipeline(stages=stages).fit(labelled)


def _save_model_and_scores(
    model: PipelineModel, scored: DataFrame, columns: Sequence[str], folder: str
) -> DataFrame:
    model.save(f"{folder}/model")
    return write_table(
        scored.select("attempt_id", "full_name", *columns), f"{folder}/scores"
    )


def _write_metrics(scored: DataFrame, metrics: dict, folder: str) -> None:
    Storage(scored.sparkSession, folder).create_text(
        f"{folder}/metrics.json", json.dumps(metrics)
    )
