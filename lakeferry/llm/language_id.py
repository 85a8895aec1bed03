"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits. For each bit, a binary naive Bayes classifier over hashed byte
n-grams separates the +1 languages from the -1 languages. The predicted language is the one whose codeword is nearest
to the classifier outputs, which tolerates a few bit errors. Decoding uses the loss-weighted distance from
Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from lakeferry.llm.arrays import GOLDEN_RATIO_64, byte_ngrams, segment_sums
from lakeferry.llm.documents import count_by_label, sample_per_label, sanitize_text
from lakeferry.llm.tasks import count_keys, map_texts

UNDETERMINED = "und"

NGRAM_ORDERS = (2, 3, 5)
SMOOTHING = 0.01

# Together these cap the model at 80 classifiers and 42 MB.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

# Use an exhaustive code (one bit per binary split) for up to this many languages.
MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC model. ``codewords`` and ``reliability`` are (languages, bits); ``weights`` is (buckets, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def distances(self, outputs: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted exponential loss, summed over bits, for each text and language."""
        positive_weights, negative_weights = (
            self.reliability * (self.codewords == sign) for sign in (1, -1)
        )
        return (
            np.exp(-outputs) @ positive_weights.T + np.exp(outputs) @ negative_weights.T
        )


def fit_language_model(
    docs: DataFrame, *, rows_per_language: int = 20_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``rows_per_language`` documents per language.

    Rows with a null ``lang`` are excluded. The input is not deduplicated.
    """
    labelled_df = docs.select(
        "doc_id", sanitize_text(), col("lang").cast("string").alias("label")
    )
    counts = count_by_label(labelled_df, MAX_LANGUAGES)
    codebook = codewords(len(counts))
    if len(counts) < 2:
        return LanguageModel(
            list(counts),
            codebook,
            np.zeros((1 << BUCKET_BITS, 0), np.float32),
            np.ones(codebook.shape),
        )
    sample_df = sample_per_label(labelled_df, counts, rows_per_language)
    weights = _fit_bit_classifiers(sample_df, codebook)
    return LanguageModel(
        list(counts),
        codebook,
        weights,
        _estimate_bit_reliability(sample_df, codebook, weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_gap: float = 0.25
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous``.

    Scores range from 0 to 1. A prediction is ambiguous if the relative gap between the distances to the two nearest
    codewords is below ``min_gap``. Ties are broken by language name. Null texts and texts without letters are labelled
    'und', marked ambiguous and scored 0, as are all texts if the model has no languages. IDs are passed through, so
    they may be null or duplicated.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(model.languages)
        nearest, runner_up, score, gap = _decode(model, texts)
        return [
            pa.array(labels[np.where(is_scorable, nearest, -1)], pa.string()),
            score * is_scorable,
            pa.array(
                labels[runner_up],
                pa.string(),
                mask=~is_scorable | (runner_up == nearest),
            ),
            ~is_scorable | (gap < min_gap),
        ]

    output_schema = (
        "lang_pred string, score double, runner_up string, ambiguous boolean"
    )
    return map_texts(
        docs.select("doc_id", sanitize_text()), predict_batch, output_schema
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive codebook for a few languages, or else the best separated of 200 balanced random ones."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_bits = np.tile(
        2 * (np.arange(num_languages)[:, None] % 2) - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_bits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def _buckets(
    texts: pa.Array, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lowercase_texts = pc.utf8_lower(texts)
    for order in NGRAM_ORDERS:
        for ngrams, offsets in byte_ngrams(lowercase_texts, order, chunk_size):
            yield (ngrams * GOLDEN_RATIO_64 >> np.uint64(64 - BUCKET_BITS)).view(
                np.int64
            ), offsets


def _fit_bit_classifiers(sample_df: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit. Languages within a class are weighted equally, regardless of size."""
    counts = count_keys(
        sample_df, lambda texts: (buckets for buckets, _ in _buckets(texts, 1 << 20))
    ).toArrow()
    frequencies = np.zeros((1 << BUCKET_BITS, len(codebook)), np.float32)
    frequencies[counts["key"].to_numpy(), counts["label"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    frequencies = frequencies / np.maximum(
        frequencies.sum(axis=0, dtype=np.float64), 1
    ) + SMOOTHING / len(frequencies)
    positive_probs, negative_probs = (
        frequencies @ (mask / mask.sum(axis=0)) for mask in (codebook > 0, codebook < 0)
    )
    return np.log(positive_probs / negative_probs).astype(np.float32)


def _predict_bits(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the classifier outputs and n-gram count for each text.

    Outputs are bounded to [-1, 1] so that one confidently wrong classifier cannot dominate the others.
    """
    log_odds = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros((len(texts), 1))
    for buckets, offsets in _buckets(texts, 1 << 15):
        log_odds += segment_sums(weights.take(buckets, axis=0), offsets)
        ngram_counts[:, 0] += np.diff(offsets)
    return np.tanh(log_odds / ngram_counts), ngram_counts


def _estimate_bit_reliability(
    sample_df: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit classifier's accuracy on each language, normalised to sum to 1 per language."""

    def evaluate_batch(batch: pa.RecordBatch) -> list:
        outputs, _ = _predict_bits(weights, batch["text"])
        return list((outputs * codebook[batch["label"].to_numpy()] > 0).T)

    bit_cols = [f"bit_{bit}" for bit in range(codebook.shape[1])]
    eval_df = map_texts(
        sample_df.select("label", "text"),
        evaluate_batch,
        ", ".join(f"{c} boolean" for c in bit_cols),
    )
    correct_counts = np.ones(codebook.shape)
    for label, *counts in (
        eval_df.groupBy("label").agg(*map(count_if, bit_cols)).collect()
    ):
        correct_counts[label] += counts
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _decode(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's nearest and runner-up language indices, top score and relative distance gap."""
    if len(model.languages) < 2:
        zeros = np.zeros(len(texts), int)
        ones = np.ones(len(texts))
        return zeros, zeros, ones, ones
    outputs, ngram_counts = _predict_bits(model.weights, texts)
    distances = model.distances(outputs)
    ranking = np.argsort(distances, axis=1, kind="stable")
    sorted_distances = np.take_along_axis(distances, ranking, axis=1)
    # Scale by length, since the same gap is stronger evidence in a longer text.
    score = 1 / np.exp(
        (sorted_distances[:, :1] - sorted_distances) * np.sqrt(ngram_counts)
    ).sum(axis=1)
    return (
        ranking[:, 0],
        ranking[:, 1],
        score,
        1 - sorted_distances[:, 0] / sorted_distances[:, 1],
    )
