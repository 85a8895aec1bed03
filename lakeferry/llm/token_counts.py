"""Corpus token totals, quantiles and truncation losses, computed from an exact histogram of document lengths.

A corpus of T tokens has at most sqrt(2 T) distinct lengths, so the histogram stays small. It can be stored, merged
with histograms of other corpora, and queried again without re-tokenizing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, lit, when

from lakeferry.functions.values import sum_or_zero
from lakeferry.llm.documents import sanitize_text
from lakeferry.llm.tasks import map_texts
from lakeferry.llm.tokens import make_broadcast_encoder
from lakeferry.operators.timelines import with_running_aggregates
from lakeferry.workspace import materialize, materialize_with_metrics

# Suffix sums are computed within buckets of this many lengths, then carried across buckets.
LENGTHS_PER_BUCKET = 4096


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count documents (``n_docs``) per length (``n_tokens``), including duplicates. Null or empty text has length 0."""
    encode = make_broadcast_encoder(docs.sparkSession, tokenizer_path)
    lengths = map_texts(
        docs.select(sanitize_text()),
        lambda batch: [np.diff(encode(batch["text"])[1])],
        "n_tokens long",
    )
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def context_limit_table(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """Compute truncation statistics, using each length in ``histogram`` and ``limits`` as a ``context_limit``.

    ``n_docs`` counts documents of exactly that length and ``docs_over`` counts longer ones. Truncating at the limit
    retains ``truncated_tokens`` of ``total_tokens`` and drops ``lost_tokens``. A limit between two rows retains
    ``docs_over`` more tokens for each token above the lower row's limit. The input may be a union of histograms.
    """
    tokens = col("n_tokens") * col("n_docs")
    histogram, totals = materialize_with_metrics(
        histogram, docs=sum_or_zero("n_docs"), tokens=sum_or_zero(tokens)
    )
    limit_col = explode(
        lit(list(limits) if totals["docs"] else []).cast("array<long>")
    ).alias("n_tokens")
    lengths = histogram.unionByName(
        histogram.sparkSession.range(1).select(limit_col), allowMissingColumns=True
    )
    lengths = lengths.groupBy("n_tokens").agg(sum_or_zero("n_docs").alias("n_docs"))
    length_desc = -col("n_tokens")
    suffix_sums = with_running_aggregates(
        lengths.withColumns({"docs_from": col("n_docs"), "tokens_from": tokens}),
        [],
        [length_desc],
        floor(length_desc / LENGTHS_PER_BUCKET),
        sums=["docs_from", "tokens_from"],
    )
    lost_tokens = col("tokens_from") - col("n_tokens") * col("docs_from")
    return materialize(
        suffix_sums.select(
            col("n_tokens").alias("context_limit"),
            "n_docs",
            (col("docs_from") - col("n_docs")).alias("docs_over"),
            (totals["tokens"] - lost_tokens).alias("truncated_tokens"),
            lost_tokens.alias("lost_tokens"),
            lit(totals["docs"]).cast("long").alias("total_docs"),
            lit(totals["tokens"]).cast("long").alias("total_tokens"),
        )
    )


def length_quantiles(
    limit_stats: DataFrame, probabilities: Sequence[float]
) -> list[int | None]:
    """Return the nearest-rank document length quantile for each probability.

    ``limit_stats`` is the output of ``context_limit_table``. If there are no documents, every quantile is None.
    """
    total_docs = limit_stats.agg(sum_or_zero("n_docs")).first()[0]
    cumulative_docs = col("total_docs") - col("docs_over")
    ranks = [
        math.ceil(Fraction(str(probability)) * total_docs)
        for probability in probabilities
    ]
    quantiles = [
        F.min(when(cumulative_docs >= rank, col("context_limit"))) for rank in ranks
    ]
    return limit_stats.filter(col("n_docs") > 0).agg(array(*quantiles)).first()[0]
