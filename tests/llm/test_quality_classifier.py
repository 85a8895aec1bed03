"""Tests for the quality classifier: solver, training data selection and accuracy on unseen documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

from lakeferry.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from lakeferry.llm.queries import quality_scores
from lakeferry.sources.literals import local_rows
from tests.llm.corpus import (
    make_documents_df,
    make_records,
    make_edge_case_records,
    generate_text,
    read_records,
)
from tests.support import to_sorted_tuples


def generate_spam(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 40).split())


def make_labels_df(spark, *pairs):
    return local_rows(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in pairs],
        "doc_id long, label int",
    )


def test_solver_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 3))
    labels = np.where(features @ [1, -2, 0] + rng.normal(size=60) > 0.5, 1, -1)
    weights, bias = dual_coordinate_descent(
        np.tile(np.arange(3), 60),
        features.ravel(),
        np.arange(0, 181, 3),
        labels,
        3,
        0.5,
        tolerance=1e-5,
        max_passes=2000,
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - labels * (features @ params[:3] + params[3]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-4
        for step in rng.normal(0, 0.02, (500, 4))
    )


def test_trains_on_bounded_sample_with_dirty_labels_and_scores_edge_cases(
    spark, like_a_large_lake
):
    texts = [
        generate_spam(seed) if seed % 4 == 0 else generate_text(seed, 40)
        for seed in range(160)
    ]
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    labels_df = make_labels_df(
        spark,
        *train_labels,
        (1, 1),
        (2, 0),
        (130, None),
        (131, 7),
        (None, 1),
        (777, 0),
        (9000, 0),
        (9101, 1),
    )
    docs_df = make_documents_df(spark, make_records(texts) + make_edge_case_records())
    rows = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, labels_df, rows_per_class=25, max_sample_features=3000
        ),
    ).collect()
    predictions = {row.doc_id: row.predicted for row in rows}
    assert [predictions[doc_id] for doc_id in range(120, 160)] == [0, 1, 1, 1] * 10
    assert len(rows) == len(texts) + len(make_edge_case_records())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    docs_df = make_documents_df(spark, make_records(["a", None]))
    empty_df = make_documents_df(spark, [])
    for pairs, prior in ([], 0.5), ([(0, 1), (1, 1)], 0.75):
        scored_df = score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, *pairs))
        )
        assert [row.score for row in scored_df.collect()] == pytest.approx(
            [prior, prior]
        )
    assert score_quality(
        empty_df, fit_quality_model(empty_df, make_labels_df(spark, (0, 0), (1, 1)))
    ).isEmpty()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        label["doc_id"]: label["quality"]
        for label in read_records(sample_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = to_sorted_tuples(quality_scores(spark, sample_dir))
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, _, _, predicted in rows
        if doc_id in held_out_ids
    )
    assert (
        confusion_matrix[1, 0] <= 0.03 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_labels_df = make_labels_df(
        spark,
        *(
            (doc_id, quality ^ (doc_id in held_out_ids))
            for doc_id, quality in true_labels.items()
        ),
    )
    flipped_labels_df.toDF("doc_id", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_sorted_tuples(quality_scores(spark, str(tmp_path))) == rows
