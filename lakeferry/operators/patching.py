"""Repair stale or corrupted copies by recopying only the partitions that differ from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from lakeferry.operators.copy_store import FolderStore, scan_parts
from lakeferry.operators.reconcile_content import PAIR, SIDES, content_print
from lakeferry.operators.skew import salted_join
from lakeferry.workspace import materialize


def patch_copies(
    copies: DataFrame, df: DataFrame, partition_col: str, store: FolderStore
) -> DataFrame:
    """Overwrite the partitions of each copy that differ from its source, and report on each patched partition.

    Copies missing from ``store`` are first initialized from ``df``. Each 'added', 'removed' or 'rewritten' partition
    is read back from the store to compute ``rows_after``, and is marked ``verified`` if it matches the source.
    A target recorded as the copy of multiple sources cannot match them all, so it is left unchanged.
    """
    partition_key = to_json(struct(partition_col)).alias("part")
    fingerprint = content_print(df).alias("version")
    keyed_df = df.select("*", partition_key)
    partition_stats = materialize(
        scan_parts(keyed_df, fingerprint, F.min(partition_col).alias(partition_col))
    )
    location_pairs = materialize(copies.select(*PAIR).distinct())
    partition_diffs = materialize(
        _compare_partitions(location_pairs, partition_stats, partition_col)
    )

    stale_targets = materialize(partition_diffs.select("target_location").distinct())
    store.sync(
        store.without_copies(stale_targets).withColumn(
            "table_location", col("target_location")
        ),
        partition_stats,
        keyed_df,
    )
    unique_source = when(count("*") == 1, F.min("source_location")).alias(
        "table_location"
    )
    sources = location_pairs.groupBy("target_location").agg(unique_source).dropna()
    store.sync(
        materialize(stale_targets.join(sources, "target_location")),
        partition_stats,
        keyed_df,
    )

    patched_df = store.read_all(stale_targets, df.drop("table_location").schema)
    patched_stats = patched_df.groupBy("target_location", partition_key).agg(
        count("*").alias("rows"), fingerprint
    )
    change_type = (
        when(isnull("target"), "added")
        .when(isnull("source"), "removed")
        .otherwise("rewritten")
    )
    report = salted_join(
        partition_diffs, patched_stats, ["target_location", "part"], "left"
    ).select(
        *PAIR,
        partition_col,
        change_type.alias("change"),
        coalesce("target.rows", lit(0)).alias("rows_before"),
        coalesce("rows", lit(0)).alias("rows_after"),
        col("version").eqNullSafe(col("source.version")).alias("verified"),
    )
    return salted_join(copies, materialize(report), PAIR).drop(*PAIR)


def _compare_partitions(
    location_pairs: DataFrame, partition_stats: DataFrame, partition_col: str
) -> DataFrame:
    """Return each pair's mismatched partitions, with the row count and fingerprint of ``source`` and ``target``."""
    source, target = (
        salted_join(
            partition_stats.withColumnRenamed("table_location", f"{side}_location"),
            location_pairs,
            [f"{side}_location"],
        ).select(*PAIR, "part", struct("rows", "version", partition_col).alias(side))
        for side in SIDES
    )
    joined = source.join(target, [*PAIR, "part"], "full")
    partition_value = coalesce(*(col(side)[partition_col] for side in SIDES))
    return joined.filter(
        ~col("source.version").eqNullSafe(col("target.version"))
    ).withColumn(partition_col, partition_value)
