"""Predefined jobs, one per operator, over a directory with the ``documents``, ``labels`` and ``pages`` tables.

Each job takes ``(spark, data_dir)``, reads its full input table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    crc32,
    lit,
    map_keys,
    map_values,
    size,
    sort_array,
)

from lakeferry.llm.documents import ROW_KEY
from lakeferry.llm.domain_classifier import fit_domain_model
from lakeferry.llm.exact_dedup import find_exact_duplicates
from lakeferry.llm.html_extraction import extract_main_text
from lakeferry.llm.jaccard_join import find_near_duplicates
from lakeferry.llm.language_id import fit_language_model, identify_languages
from lakeferry.llm.license_scan import scan_licenses
from lakeferry.llm.license_templates import BASE_PHRASES, NOTICES
from lakeferry.llm.mixing import MixPlan, mix_to_targets
from lakeferry.llm.packing import pack_documents, padded_length
from lakeferry.llm.quality_classifier import fit_quality_model, score_quality
from lakeferry.llm.quality_rules import apply_quality_rules
from lakeferry.llm.token_counts import (
    context_limit_table,
    length_histogram,
    length_quantiles,
)
from lakeferry.llm.tokens import resolve_tokenizer_path
from lakeferry.sources.lake import Lake
from lakeferry.sources.storage import Storage

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))
PERCENTILES = (50, 90, 99)

# Label column used to train the domain classifier for data mixing.
DOMAIN_LABEL = "lang"

# A single file up to this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full table, repartitioning it for parallelism if it is a single small file."""
    lake = Lake(spark, data_dir)
    df = lake.table(name)
    storage = Storage(spark, lake.folder)
    path = lake.path(name)
    if (
        storage.is_file(path)
        and 2 * MIN_TASK_BYTES
        <= (size_bytes := storage.count_bytes(path))
        <= ROW_GROUP_BYTES
    ):
        return df.repartition(
            min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES)
        )
    return df


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% ``held_out`` split is excluded from training."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licenses, returning base phrase positions and labels, plus the labels of all matches."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    scanned = scan_licenses(
        read_table(spark, data_dir), BASE_PHRASES + NOTICES
    ).withColumn("base", base_matches)
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _concat_distinct_labels("base.label").alias("base_labels"),
        _concat_distinct_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("n_rows", ROW_KEY)


EXACT_COPIES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, length(coalesce(text, '')) AS code_points,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
        FROM documents)
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
    FROM texts"""


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = DOMAIN_LABEL,
    plan: MixPlan = MixPlan(),
) -> DataFrame:
    """Return each document's sampling rate, copy count and group totals in a mix that balances sources and domains.

    ``domain`` is the most likely domain. The totals are the token counts requested by the weights (wanted), targeted
    by the fit after adjusting for undersized groups (target), and produced by the sampling rates (expected).
    """
    docs = read_table(spark, data_dir)
    mix = mix_to_targets(docs, fit_domain_model(docs, label), plan)
    top_domain = array_max(
        arrays_zip(map_values("posteriors"), map_keys("posteriors").alias("name"))
    )["name"]
    totals = {
        f"{dimension}_{metric}_tokens": mix.of_group(dimension, metric, col(dimension))
        for dimension in ("source", "domain")
        for metric in ("wanted", "target", "expected")
    }
    return (
        mix.rates.drop("n_rows", ROW_KEY)
        .withColumn("domain", top_domain)
        .withColumns(totals)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir), path, end_id=EOS_TOKEN_ID, capacity=SEQUENCE_TOKENS
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of the token ids and the padded sequence length to each packed piece."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
        padded_length(col("sequence_length"), SEQUENCE_TOKENS).alias("padded_length"),
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links, at Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir)).drop("n_rows", ROW_KEY)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, perplexity and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir)).drop(ROW_KEY)


def token_totals(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return truncation statistics at each document length and common context limit, plus length percentiles."""
    histogram = length_histogram(
        read_table(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
    )
    limit_stats = context_limit_table(histogram, CONTEXT_LIMITS)
    lengths = length_quantiles(limit_stats, [percent / 100 for percent in PERCENTILES])
    return limit_stats.withColumns(
        {
            f"p{percent}_tokens": lit(length).cast("long")
            for percent, length in zip(PERCENTILES, lengths)
        }
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score. Labels in the 25% ``held_out`` split are excluded from training."""
    docs = read_table(spark, data_dir)
    labels = (
        Lake(spark, data_dir)
        .table("labels")
        .select("doc_id", col("quality").alias("label"))
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter(~_is_held_out()))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _concat_distinct_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
