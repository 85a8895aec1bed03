"""Soft domain classification using naive Bayes over hashed word features, built on DataFrame functions only."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lakeferry.functions.values import sum_or_zero
from lakeferry.llm.documents import (
    ROW_KEY,
    count_by_label,
    get_largest_groups,
    row_key,
    sample_per_label,
    sanitize_text,
)
from lakeferry.workspace import materialize_with_metrics

# Together these limits cap the size of the broadcast model at 34 MB.
BUCKETS = 1 << 16
MAX_DOMAINS = 64
OTHER_DOMAINS = ""

SMOOTHING = 0.1


class DomainModel(NamedTuple):
    """A fitted model. ``words`` holds the ``log_shares`` of each observed ``bucket``, in the order of ``domains``."""

    domains: list[str]
    log_priors: list[float]
    words: DataFrame


def fit_domain_model(
    labelled_docs: DataFrame, label: str, *, rows_per_domain: int = 5_000
) -> DomainModel:
    """Fit a model that predicts the ``label`` column from ``text``, sampling about ``rows_per_domain`` rows per domain.

    Rows with a null label are dropped. The rarest labels beyond ``MAX_DOMAINS`` are merged into one domain, named '',
    which is also the only domain if no row has a label.
    """
    train_df = labelled_docs.select(
        "doc_id", sanitize_text(), col(label).cast("string").alias("label")
    )
    is_rare = ~col("label").isin(
        get_largest_groups(train_df, "label", F.count("*"), MAX_DOMAINS - 1)
    )
    train_df = train_df.dropna(subset="label").withColumn(
        "label", when(is_rare, OTHER_DOMAINS).otherwise(col("label"))
    )
    label_counts = count_by_label(train_df, MAX_DOMAINS) or {OTHER_DOMAINS: 1}
    words = sample_per_label(train_df, label_counts, rows_per_domain).select(
        "label", explode_outer(_split_words()).alias("word")
    )
    count_cols = [f"in_{i}" for i in range(len(label_counts))]
    bucket_counts = (
        words.dropna()
        .groupBy(_bucket())
        .agg(
            *(
                count_if(col("label") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
    )
    bucket_counts, totals = materialize_with_metrics(
        bucket_counts, **{name: sum_or_zero(name) for name in count_cols}
    )
    log_likelihoods = array(
        *(
            log(col(name) / max(totals[name], 1) + SMOOTHING / BUCKETS)
            for name in count_cols
        )
    )
    log_priors = [
        math.log(count / sum(label_counts.values())) for count in label_counts.values()
    ]
    return DomainModel(
        list(label_counts),
        log_priors,
        bucket_counts.select("bucket", log_likelihoods.alias("log_shares")),
    )


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return one row per document with its row key, ``source``, ``n_rows``, ``n_tokens`` (words) and ``posteriors``.

    Words violate the naive Bayes independence assumption, so the log-likelihood is scaled to grow with the square root
    of the word count. A text with no known words gets the priors, i.e. each domain's fraction of the labelled rows.
    """
    words = docs.select(
        row_key(docs), col("source").cast("string"), sanitize_text()
    ).select(
        ROW_KEY, "source", posexplode_outer(_split_words()).alias("position", "word")
    )
    n_rows = count_if(coalesce("position", lit(0)) == 0)
    n_tokens = (F.count("word") / n_rows).cast("long")
    damping = n_rows * sqrt(greatest(n_tokens, lit(1)))
    scores = [
        log_prior + sum_or_zero(col("log_shares")[i]) / damping
        for i, log_prior in enumerate(model.log_priors)
    ]
    scored_docs = (
        words.withColumn("bucket", _bucket())
        .join(broadcast(model.words), "bucket", "left")
        .groupBy(ROW_KEY, "source")
        .agg(
            n_rows.alias("n_rows"),
            n_tokens.alias("n_tokens"),
            array(*scores).alias("scores"),
        )
    )
    odds = transform("scores", lambda score: exp(score - array_max("scores")))
    posteriors = transform(
        "odds",
        lambda value: value / aggregate("odds", lit(0.0), lambda acc, x: acc + x),
    )
    return (
        scored_docs.withColumn("odds", odds)
        .withColumn("posteriors", posteriors)
        .drop("scores", "odds")
    )


def _split_words() -> Column:
    return regexp_extract_all("text", lit(r"\S+"), 0)


def _bucket() -> Column:
    return when(col("word").isNotNull(), pmod(xxhash64("word"), lit(BUCKETS))).alias(
        "bucket"
    )
