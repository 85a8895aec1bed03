"""Tests for model accuracy on held-out attempts, feature leakage and error clustering."""

import json
import math

import numpy as np
import pytest

from lakeferry.functions.failure_rules import REPAIR_RULES
from lakeferry.models.error_families import cluster_errors
from lakeferry.models.features import with_features
from lakeferry.models.forecasts import load_model, predict_risk, predict_seconds
from lakeferry.queries.forecasts import (
    copy_failure_model,
    copy_time_model,
    failure_clusters,
)
from lakeferry.sources.lake import Lake
from tests.support import timestamp_at, create_df, run_sql, to_sorted_tuples

ATTEMPT_COLUMNS = (
    "attempt_id",
    "full_name",
    "source_location",
    "target_location",
    "started_at",
)
EXAMPLES_SQL = """
SELECT DISTINCT attempt_id, status, started_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_training,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM copy_outcomes WHERE target_location <> ''
"""


def build_attempt_features(lake, attempt_id):
    attempt_df = (
        lake.outcomes.where(f"attempt_id = {attempt_id}")
        .select(*ATTEMPT_COLUMNS)
        .distinct()
    )
    return with_features(attempt_df, lake.outcomes, lake.log)


def test_copy_time_model_beats_median_baseline_and_matches_after_reload(
    spark, sample_dir, tmp_path
):
    scores = (
        copy_time_model(spark, sample_dir, output=str(tmp_path)).toArrow().to_pandas()
    )
    examples = (
        run_sql(sample_dir, EXAMPLES_SQL)
        .to_pandas()
        .query("status == 'cloned' and seconds > 0")
    )
    assert sorted(scores.attempt_id) == sorted(
        examples.query("not is_training").attempt_id
    )

    model_error = np.abs(
        np.log(scores.predicted_seconds / scores.actual_seconds)
    ).mean()
    baseline_error = np.abs(
        np.log(examples.query("is_training").seconds.median() / scores.actual_seconds)
    ).mean()
    assert model_error <= 0.75 * baseline_error
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["model_error"] == pytest.approx(model_error)
    assert metrics["baseline_error"] == pytest.approx(baseline_error, rel=0.01)

    rescored_df = predict_seconds(
        load_model(str(tmp_path)),
        build_attempt_features(Lake(spark, sample_dir), scores.attempt_id[0]),
    )
    assert rescored_df.first().predicted_seconds == pytest.approx(
        scores.predicted_seconds[0]
    )


def test_failure_model_meets_auc_threshold_and_matches_after_reload(
    spark, sample_dir, tmp_path
):
    scores = (
        copy_failure_model(spark, sample_dir, output=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    examples = run_sql(sample_dir, EXAMPLES_SQL).to_pandas()
    assert sorted(scores.attempt_id) == sorted(
        examples.query("not is_training").attempt_id
    )
    assert scores.risk.between(0, 1).all()

    pairwise_diffs = np.subtract.outer(
        scores.risk[scores.failed].to_numpy(), scores.risk[~scores.failed].to_numpy()
    )
    auc = (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2
    assert auc >= 0.65
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["rightly_ordered_pairs"] == pytest.approx(auc)

    rescored_df = predict_risk(
        load_model(str(tmp_path)),
        build_attempt_features(Lake(spark, sample_dir), scores.attempt_id[0]),
    )
    assert rescored_df.first().risk == pytest.approx(scores.risk[0])


@pytest.mark.parametrize(
    "cutoff",
    [timestamp_at(days=31), timestamp_at(days=-400)],
    ids=["trained", "untrained"],
)
def test_predictions_are_in_range_for_edge_case_attempts(spark, awkward_dir, cutoff):
    durations = to_sorted_tuples(
        copy_time_model(spark, awkward_dir, cutoff), "predicted_seconds"
    )
    risks = to_sorted_tuples(copy_failure_model(spark, awkward_dir, cutoff), "risk")
    assert durations and all(0 < seconds < math.inf for (seconds,) in durations)
    assert risks and all(0 <= risk <= 1 for (risk,) in risks)


def test_features_do_not_leak_current_outcome_or_future_events(spark):
    def compute_features(outcomes, log_entries):
        planned_df = create_df(spark, "copy_outcomes", {"attempt_id": 2}).select(
            *ATTEMPT_COLUMNS
        )
        return with_features(
            planned_df,
            create_df(spark, "copy_outcomes", *outcomes),
            create_df(spark, "file_log", *log_entries),
        ).first()

    past_attempt = {
        "attempt_id": 1,
        "status": "uncloned",
        "started_at": timestamp_at(days=-1),
        "finished_at": timestamp_at(hours=-23),
    }
    current_attempt = {"attempt_id": 2, "finished_at": timestamp_at(seconds=0)}
    running_attempt = {
        "attempt_id": 3,
        "started_at": timestamp_at(hours=-1),
        "finished_at": timestamp_at(seconds=1),
    }
    past_commit = {"file_path": "a"}
    future_commit = {
        "file_path": "b",
        "commit_version": 1,
        "committed_at": timestamp_at(microseconds=1),
    }

    features = compute_features([past_attempt], [past_commit])
    assert (features.failed_last_time, features.log_files) == (
        1,
        pytest.approx(math.log(2)),
    )
    assert (
        compute_features(
            [past_attempt, current_attempt, running_attempt],
            [past_commit, future_commit],
        )
        == features
    )


def test_clusters_errors_differing_in_names_stack_traces_or_one_word(spark):
    # The error messages are synthetic.
    errors = [
        "Denied: user ann of team red may not read /a/1",
        "Denied: user bob of team blue may not read /b/2\n\tat step_3",
        "Denied: user cy of team red may not read /c/3",
        "worker 7 ran out of memory",
        "worker 8 ran out of memory\n\tat step_4",
        "disk full",
        "disk broken",
        None,
        "404",
        f"{REPAIR_RULES[1].phrase} 'none'",
    ]
    attempts = [
        {
            "attempt_id": i,
            "full_name": f"db.t{i}",
            "status": "uncloned",
            "error_reason": error,
        }
        for i, error in enumerate(errors)
    ]
    clusters_df = cluster_errors(
        create_df(spark, "copy_outcomes", *attempts, *attempts)
    )
    assert to_sorted_tuples(
        clusters_df, "family", "failures", "phrase", "coverage", "precision"
    ) == [
        (0, 3, "may not read", 1.0, 1.0),
        (3, 2, "ran out of memory", 1.0, 1.0),
        (5, 1, "disk full", 1.0, 1.0),
        (6, 1, "disk broken", 1.0, 1.0),
        (7, 2, None, None, None),
    ]


def test_suggested_rule_phrase_matches_its_cluster(spark, sample_dir):
    failures_sql = "SELECT DISTINCT attempt_id, coalesce(error_reason, '') FROM copy_outcomes WHERE status = 'uncloned'"
    messages = run_sql(sample_dir, failures_sql)[1].to_pylist()
    unmatched = [
        message
        for message in messages
        if not any(rule.phrase in message for rule in REPAIR_RULES)
    ]
    clusters = failure_clusters(spark, sample_dir).collect()

    assert sum(cluster.failures for cluster in clusters) == len(unmatched)
    for cluster in clusters:
        matches = [
            message
            for message in unmatched
            if (cluster.phrase in message if cluster.phrase else not message)
        ]
        assert len(matches) == cluster.failures


def test_returns_no_clusters_without_failures(spark, empty_dir):
    assert failure_clusters(spark, empty_dir).isEmpty()
