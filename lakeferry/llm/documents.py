"""Shared helpers for document tables: row keys, training samples and applying per-document copy counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    desc,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from lakeferry.operators.skew import LookupTable, with_group_aggregates

ROW_KEY = "row_key"
CONTENT_COLUMNS = ("text", "lang", "source")

# A duplicate group is salted across tasks once it has this many rows and a disproportionate share of the total.
MIN_SLICE_ROWS = 200


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as ``text``, mapping null to '' and invalid UTF-8 bytes to the replacement character."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        "text"
    )


def row_key(docs: DataFrame) -> Column:
    """Build a document's join key from ``doc_id`` and a content hash.

    The key is safe to join on even when ids are null or duplicated. Rows with the same key are duplicate documents.
    """
    content_cols = [name for name in CONTENT_COLUMNS if name in docs.columns]
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    ).alias(ROW_KEY)


def row_sort_key(*leading_cols: Column) -> Column:
    """Build a struct that sorts by ``leading_cols``, then ``doc_id`` with nulls last. Its last field is the row key."""
    return struct(
        *leading_cols, col(ROW_KEY)["doc_id"].isNull().alias("no_id"), ROW_KEY
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add group-level ``aggregates`` to each row, splitting skewed groups across tasks."""
    return with_group_aggregates(df, [key], *aggregates, min_slice_rows=MIN_SLICE_ROWS)


def get_largest_groups(
    df: DataFrame, group_col: str, size_expr: Column, limit: int
) -> list:
    """Return up to ``limit`` non-null values of ``group_col``, ranked by the aggregate ``size_expr`` descending."""
    group_sizes = (
        df.dropna(subset=group_col).groupBy(group_col).agg(size_expr.alias("size"))
    )
    return [
        row[group_col]
        for row in group_sizes.orderBy(desc("size"), group_col).take(limit)
    ]


def count_by_label(df: DataFrame, max_labels: int) -> dict:
    """Return the row count for each non-null ``label``, sorted by label."""
    label_counts = (
        df.filter(col("label").isNotNull())
        .groupBy("label")
        .count()
        .orderBy("label")
        .take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"A classifier of this kind can learn at most {max_labels} labels"
        )
    return dict(label_counts)


def sample_per_label(
    df: DataFrame, label_counts: dict, rows_per_label: int
) -> DataFrame:
    """Take a stratified sample, deterministic on ``doc_id``, capping each label at about ``rows_per_label`` rows.

    ``label_counts`` is the result of ``count_by_label`` on ``df``. Each ``label`` is replaced by its index in it.
    """
    label_index = array_position(lit(list(label_counts)), col("label")).cast("int") - 1
    sample_fractions = lit([rows_per_label / count for count in label_counts.values()])
    indexed_df = df.filter(col("label").isNotNull()).withColumn("label", label_index)
    return indexed_df.filter(
        deterministic_uniform("doc_id", lit("sample")) < sample_fractions[col("label")]
    )


def apply_copy_counts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Drop or replicate documents according to ``copy_counts``, preserving all columns of ``docs``.

    ``copy_counts`` has a row key, its input row count ``n_rows`` and its output count ``copies``. Unmatched documents
    pass through unchanged. Only changed counts are joined, which avoids shuffling texts when there are few changes.
    """
    changes = LookupTable(
        copy_counts.filter(col("copies") != col("n_rows")).select(
            ROW_KEY, "n_rows", "copies"
        )
    )
    joined_df = changes.join(
        docs.select(row_key(docs), struct("*").alias("document")), [ROW_KEY], "left"
    )
    needs_dedup = ((col("n_rows") > 1) & (col("copies") > 0)).eqNullSafe(True)
    if not changes.table.filter(needs_dedup).isEmpty():
        canonical_doc = min_by("document", to_json("document")).alias("document")
        deduplicated_df = (
            joined_df.filter(needs_dedup)
            .groupBy(ROW_KEY, "n_rows", "copies")
            .agg(canonical_doc)
        )
        joined_df = joined_df.filter(~needs_dedup).unionByName(deduplicated_df)
    return joined_df.select(
        inline(array_repeat("document", coalesce("copies", lit(1)).cast("int")))
    )
