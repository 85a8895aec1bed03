"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last returns rows of ``docs`` with their columns unchanged. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lakeferry.llm.documents import ROW_KEY, apply_copy_counts
from lakeferry.llm.domain_classifier import fit_domain_model
from lakeferry.llm.exact_dedup import find_exact_duplicates
from lakeferry.llm.jaccard_join import find_near_duplicates
from lakeferry.llm.mixing import mix_to_targets
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.quality_rules import apply_quality_rules
from lakeferry.llm.queries import (
    DOMAIN_LABEL,
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILENAME,
    read_table,
    with_checksums,
)
from lakeferry.llm.tokens import resolve_tokenizer_path
from lakeferry.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows share one result."""
    rejected = (
        apply_quality_rules(docs)
        .filter(~col("kept"))
        .groupBy(ROW_KEY)
        .agg(count("*").alias("n_rows"))
    )
    return apply_copy_counts(docs, rejected.withColumn("copies", lit(0)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the longest and breaking ties by smallest id."""
    return apply_copy_counts(
        docs, find_exact_duplicates(docs).withColumn("copies", col("kept").cast("int"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Empty texts form a single cluster."""
    return apply_copy_counts(
        docs, find_near_duplicates(docs).withColumn("copies", col("kept").cast("int"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and domains without replacement. Null sources count as one source."""
    return apply_copy_counts(
        docs, mix_to_targets(docs, fit_domain_model(docs, DOMAIN_LABEL)).rates
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position. An empty text yields only the EOS token."""
    return with_checksums(
        pack_documents(
            docs,
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            end_id=EOS_TOKEN_ID,
            capacity=SEQUENCE_TOKENS,
        )
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
