"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

Follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). All n-grams in
the corpus are counted, without pruning. Byte n-grams need no vocabulary and work for any script. They also avoid
hot keys: a context has at most 256 continuations, and an n-gram at most 256 extensions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    expr,
    inline,
    least,
    lit,
    log2,
    shiftright,
    struct,
    try_divide,
    when,
)

from lakeferry.functions.values import sum_or_zero
from lakeferry.llm.arrays import byte_ngrams, mix64, segment_sums
from lakeferry.llm.tasks import count_keys
from lakeferry.operators.skew import lookup_join
from lakeferry.workspace import materialize, materialize_with_metrics

# Discounts for counts of 1, 2 and 3+, used when a language has too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramLookup:
    """Sorted (language, n-gram) hashes, with the surprisal in bits of each n-gram's last byte given its context."""

    order: int
    hashes: np.ndarray
    bits: np.ndarray

    def look_up(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return, for each text, the total surprisal of its matched n-grams and a list of the unmatched ones."""
        bits = np.zeros(len(texts))
        missing_ngrams = []
        missing_text_indices = []
        for ngrams, offsets in byte_ngrams(texts, self.order):
            encoded = pa.array(
                _hash_ngrams(np.repeat(labels, np.diff(offsets)), ngrams)
            ).dictionary_encode()
            surprisals = self._search(encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            missing_indices = np.flatnonzero(np.isnan(surprisals))
            surprisals[missing_indices] = 0
            bits += segment_sums(surprisals, offsets)
            missing_ngrams.append(ngrams[missing_indices].view(np.int64))
            missing_text_indices.append(
                np.searchsorted(offsets, missing_indices, side="right") - 1
            )
        missing_offsets = np.searchsorted(
            np.concatenate(missing_text_indices), np.arange(len(texts) + 1)
        )
        return bits, pa.ListArray.from_arrays(
            missing_offsets, np.concatenate(missing_ngrams)
        )

    def _search(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), np.nan)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.bits[indices], np.nan)


class NgramModel(NamedTuple):
    """An in-memory lookup of ``frequent`` n-grams and a DataFrame (``label``, ``key``, ``bits``) of ``rare`` ones."""

    frequent: NgramLookup
    rare: DataFrame


def fit_kneser_ney(
    rows: DataFrame, *, order: int = 5, max_array_entries: int = 4_000_000
) -> NgramModel:
    """Fit one model per integer ``label`` on the non-null ``text`` of all ``rows``.

    An n-gram is frequent if it accounts for at least ``1 / max_array_entries`` of all occurrences. This bounds the
    lookup arrays regardless of corpus size and keeps hot keys out of the rare table, without changing any probability.
    """
    if not 2 <= order <= 7:
        raise ValueError("The order of the model must be from 2 to 7")
    counts_df = count_keys(
        rows, lambda texts: (ngrams for ngrams, _ in byte_ngrams(texts, order))
    )
    counts_df, metrics = materialize_with_metrics(
        counts_df, occurrences=sum_or_zero("count")
    )
    surprisal_df = materialize(
        _interpolate(
            _apply_discounts(_compute_adjusted_counts(counts_df, order)), order
        )
    )
    is_frequent = col("count") >= metrics["occurrences"] / max_array_entries
    frequent_table = surprisal_df.filter(is_frequent).drop("count").toArrow()
    hashes = _hash_ngrams(
        frequent_table["label"].to_numpy(), frequent_table["key"].to_numpy()
    )
    sort_indices = np.argsort(hashes)
    lookup = NgramLookup(
        order, hashes[sort_indices], frequent_table["bits"].to_numpy()[sort_indices]
    )
    return NgramModel(lookup, surprisal_df.filter(~is_frequent).drop("count"))


def _hash_ngrams(labels: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return mix64(ngrams.view(np.uint64)) ^ labels.view(np.uint64)


def _compute_adjusted_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    suffixes = [
        struct(
            lit(length).alias("order"),
            shiftright("key", 8 * (order - length)).alias("key"),
        )
        for length in range(2, order + 1)
    ]
    suffix_df = counts_df.select("label", inline(array(*suffixes))).distinct()
    lower_df = suffix_df.groupBy(
        "label", (col("order") - 1).alias("order"), shiftright("key", 8).alias("key")
    ).count()
    return materialize(lower_df).unionByName(counts_df.withColumn("order", lit(order)))


def _estimate_discounts() -> Column:
    """Estimate the three discounts for a group of n-grams from its counts of counts (n1 to n4)."""
    n = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(n[1], n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * ratio * try_divide(n[count + 1], n[count])
        for count in (1, 2, 3)
    ]
    is_valid = (least(*n.values()) > 0) & (least(*estimates) > 0)
    return when(is_valid, array(*estimates)).otherwise(lit(list(FALLBACK_DISCOUNTS)))


def _apply_discounts(ngrams_df: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``share``) and the ``backoff`` weight of its context."""
    discounts_df = ngrams_df.groupBy("label", "order").agg(
        _estimate_discounts().alias("discounts")
    )
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    context_window = Window.partitionBy(
        "label", "order", expr("key % shiftleft(1L, 8 * (`order` - 1))")
    )
    total = F.sum("count").over(context_window)
    weights = {
        "share": (col("count") - discount) / total,
        "backoff": F.sum(discount).over(context_window) / total,
    }
    return materialize(
        lookup_join(ngrams_df, discounts_df, ["label", "order"])
        .withColumns(weights)
        .drop("discounts")
    )


def _interpolate(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Compute the surprisal (``bits``) of the highest-order n-grams.

    Each order is interpolated with the next lower order, and unigrams with the uniform distribution.
    """
    probability = col("share") + col("backoff") * col("lower")
    current_df = ngrams_df.filter(col("order") == 1).withColumn("lower", lit(1 / 256))
    for length in range(2, order + 1):
        lower_df = current_df.select(
            "label", col("key").alias("suffix"), probability.alias("lower")
        )
        higher_df = ngrams_df.filter(col("order") == length).withColumn(
            "suffix", shiftright("key", 8)
        )
        current_df = higher_df.join(lower_df, ["label", "suffix"])
    return current_df.select(
        "label", "key", "count", (-log2(probability)).cast("float").alias("bits")
    )
