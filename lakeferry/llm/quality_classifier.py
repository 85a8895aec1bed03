"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM).

Following Wang and Manning, "Baselines and Bigrams" (2012), a text is represented as its set of n-grams, each scaled
by its log-count ratio between positive and negative examples. Spark computes those counts over all labelled rows.
The hinge loss is minimised on a bounded sample using Hsieh et al., "A Dual Coordinate Descent Method for
Large-scale Linear SVM" (2008), and Platt scaling converts margins to scores.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size

from lakeferry.llm.arrays import (
    EncodedWords,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    window_hashes,
)
from lakeferry.llm.documents import (
    count_by_label,
    sample_per_label,
    deterministic_uniform,
    sanitize_text,
)
from lakeferry.llm.tasks import count_keys, map_texts
from lakeferry.operators.skew import LookupTable, lookup_join
from lakeferry.workspace import materialize

WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3)

# Word n-grams and word shape n-grams each hash into half of the feature space, which caps the model size at 8 MB.
FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

# Minimum document frequency. Rarer n-grams overfit to individual texts instead of describing their class.
MIN_TEXTS_PER_FEATURE = 3

# Maps each byte to its word shape class: letters by case, all digits to "0", other ASCII characters to themselves.
BYTE_SHAPES = np.minimum(np.arange(256), 128).astype(np.uint64)
BYTE_SHAPES[list(string.ascii_lowercase.encode())] = 128
BYTE_SHAPES[list(string.ascii_uppercase.encode())] = ord("A")
BYTE_SHAPES[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. ``weights`` and ``bias`` give the log odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, offsets = _extract_features(texts)
        log_odds = (
            segment_sums(
                _l2_normalize(self.ratios, features, offsets) * self.weights[features],
                offsets,
            )
            + self.bias
        )
        return _sigmoid(log_odds)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 4_000,
    max_sample_features: int = 6_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``label`` of 0 or 1) from the texts in ``docs``.

    The SVM is fitted on about ``rows_per_class`` texts per class, or fewer if they contain more than
    ``max_sample_features`` n-grams in total. Only that sample is collected. Null ids, invalid labels and ids with
    conflicting labels are dropped, and duplicate labels count once. If either class has no examples, every text is
    scored with the smoothed prior of label 1, which is 0.5 if there are no labels at all.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )
    label_lookup = LookupTable(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    counts = count_by_label(label_lookup.table, 2)
    if len(counts) < 2:
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
        )

    texts = docs.select("doc_id", sanitize_text())
    ratios = _compute_log_count_ratios(label_lookup.join(texts, ["doc_id"]))
    sample = lookup_join(
        texts, sample_per_label(label_lookup.table, counts, rows_per_class), ["doc_id"]
    )
    features, offsets, sample_labels = _collect_features(sample, max_sample_features)
    values = _l2_normalize(ratios, features, offsets)
    weights, bias = dual_coordinate_descent(
        features, values, offsets, 2 * sample_labels - 1, NUM_FEATURES, cost
    )
    margins = segment_sums(values * weights[features], offsets) + bias
    slope, intercept = _fit_sigmoid(
        margins, sample_labels, np.array(list(counts.values()))
    )
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) for each input row.

    Null text is scored as empty text. Ids are passed through unchanged, so they may be null or duplicated.
    """
    scored = map_texts(
        docs.select("doc_id", sanitize_text()),
        lambda batch: [model.scores(batch["text"])],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def dual_coordinate_descent(
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    signs: np.ndarray,
    num_features: int,
    cost: float,
    *,
    tolerance: float = 0.02,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias on sparse rows, minimising half their squared norm plus ``cost`` times the hinge loss."""
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = segment_sums(values**2, offsets) + 1
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for row in rng.permutation(len(signs)):
            row_slice = slice(offsets[row], offsets[row + 1])
            gradient = (
                signs[row]
                * (weights.take(features[row_slice]) @ values[row_slice] + bias)
                - 1
            )
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if delta:
                max_gradient = max(max_gradient, abs(gradient))
                duals[row] += delta
                weights[features[row_slice]] += delta * signs[row] * values[row_slice]
                bias += delta * signs[row]
        if max_gradient < tolerance:
            break
    return weights, float(bias)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with offsets."""
    words = EncodedWords.of(texts)
    keys = []
    for block, (tokens, orders) in enumerate(
        [(words.hashes(), WORD_ORDERS), (_compute_word_shapes(words), SHAPE_ORDERS)]
    ):
        for order in orders:
            hashes, offsets = window_hashes(tokens, words.offsets, order)
            features = (hashes >> np.uint64(65 - FEATURE_BITS)).view(
                np.int64
            ) + block * NUM_FEATURES // 2
            keys.append(segment_ids(offsets) << FEATURE_BITS | features)
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (distinct_keys & NUM_FEATURES - 1).astype(np.int32), offsets


def _compute_word_shapes(words: EncodedWords) -> np.ndarray:
    """Encode each word's first and last byte classes and whether it repeats the previous word.

    These shape features generalise to unseen words.
    """
    data, offsets = flatten_bytes(words.vocabulary)
    vocab_shapes = (
        BYTE_SHAPES[data[offsets[:-1]]] * 256 + BYTE_SHAPES[data[offsets[1:] - 1]]
    )
    is_repeat = (
        np.diff(
            segment_ids(words.offsets) * len(words.vocabulary) + words.ids, prepend=-1
        )
        == 0
    )
    return vocab_shapes[words.ids] * 2 + is_repeat


def _l2_normalize(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's feature ratios scaled to unit L2 norm, so long and short texts have equal weight."""
    values = ratios[features]
    norms = np.sqrt(segment_sums(values**2, offsets)).astype(np.float32)
    return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))


def _compute_log_count_ratios(labelled: DataFrame) -> np.ndarray:
    key_counts = count_keys(
        labelled, lambda texts: [_extract_features(texts)[0].astype(np.int64)]
    )
    class_sums = [
        F.sum(col("count") * (col("label") == label).cast("int")).alias(f"in_{label}")
        for label in (0, 1)
    ]
    frequent = (
        key_counts.groupBy("key")
        .agg(*class_sums)
        .filter(f"in_0 + in_1 >= {MIN_TEXTS_PER_FEATURE}")
        .toArrow()
    )
    counts = np.array([frequent["in_0"], frequent["in_1"]], np.float64)
    # Smooth each class in proportion to its size. Equal smoothing would bias rare features towards the minority class.
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / totals + 1 / totals.min()
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[frequent["key"].to_numpy()] = np.log(positive_freq / negative_freq)
    return ratios


def _collect_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, offsets and labels for as many whole texts as fit in half of ``max_features`` per class."""

    def featurize(batch: pa.RecordBatch) -> list:
        features, offsets = _extract_features(batch["text"])
        return [pa.ListArray.from_arrays(offsets, features)]

    randomized = sample.withColumn("draw", deterministic_uniform("doc_id", "text"))
    featurized = materialize(map_texts(randomized, featurize, "features array<int>"))
    window = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    capped = featurized.withColumn("held", F.sum(size("features")).over(window)).filter(
        col("held") <= max_features // 2
    )
    table = capped.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    lists = table["features"].combine_chunks()
    return (
        lists.flatten().to_numpy(),
        lengths_to_offsets(lists.value_lengths().to_numpy()),
        table["label"].to_numpy(),
    )


def _fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method, reweighting each class to its original size."""
    sample_counts = np.maximum(np.bincount(labels, minlength=2), 1)
    targets = np.array(
        [1 / (sample_counts[0] + 2), (sample_counts[1] + 1) / (sample_counts[1] + 2)]
    )[labels]
    weights = (class_sizes / class_sizes.sum() / sample_counts)[labels]
    inputs = np.column_stack([margins, np.ones(len(margins))])
    parameters = np.zeros(2)
    for _ in range(30):
        scores = _sigmoid(inputs @ parameters)
        hessian = (inputs.T * weights * scores * (1 - scores)) @ inputs + 1e-9 * np.eye(
            2
        )
        parameters -= np.linalg.solve(
            hessian, inputs.T @ (weights * (scores - targets))
        )
    return float(parameters[0]), float(parameters[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
