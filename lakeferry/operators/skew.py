"""Skew-aware joins and writes for data in which one table, database or folder accounts for many of the rows.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. That does not
hold when one side is aggregated on the join key, which is the common case here. These helpers therefore detect
hot keys first and salt only their rows. Salts are deterministic, so a task retried after an executor loss
sends every row to the same partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from lakeferry.functions.values import quoted_name, sum_or_zero
from lakeferry.session import has_small_inputs, get_shuffle_partitions
from lakeferry.workspace import materialize_with_metrics

# Session settings as (key, default): the minimum row count that justifies a separate task, and the maximum
# size of a broadcast lookup table.
MIN_ROWS_PER_SALT_BUCKET = ("spark.lakeferry.minSliceRows", 10_000)
MAX_BROADCAST_BYTES = ("spark.lakeferry.maxBroadcastBytes", 64 * 1024 * 1024)

# Several salt buckets can hash to the same task, so each is sized to a fraction of the average task's rows.
SALT_BUCKETS_PER_TASK = 8

# Column of a pre-aggregated DataFrame that holds the number of input rows each row represents.
WEIGHT_COLUMN = "_weight"


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weigh: DataFrame | None = None,
    min_slice_rows: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    Rows of ``other`` are replicated for hot keys only. If given, ``weigh`` is used to count the keys; it should
    have the same skew as ``rows`` and be cheaper to compute. Its rows are weighted by ``WEIGHT_COLUMN`` if that
    column is present. For a fan-out join, pass a lower ``min_slice_rows``, which also forces hot key detection
    on small inputs.
    """
    num_buckets = _salt_buckets_per_key(rows, keys, weigh, min_slice_rows)
    if num_buckets is None:
        return rows.join(other, list(keys), how)
    # Cast the join keys, since equal values only hash the same if their types match.
    aligned = other.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = aligned.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return (
        rows.withColumn("_salt", _salt(rows, num_buckets))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


class LookupTable:
    """A table that is materialized and sized once for joins to much larger DataFrames.

    Tables up to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling the large side. Larger ones fall back
    to ``salted_join``. Additional ``metrics`` can be collected in the same pass.
    """

    def __init__(self, table: DataFrame, /, **metrics: Column) -> None:
        size_bytes = sum_or_zero(octet_length(to_json(struct(*table.columns))))
        self.table, self.measured = materialize_with_metrics(
            table, size=size_bytes, **metrics
        )
        self.is_small = self.measured["size"] <= _get_int_setting(
            table, MAX_BROADCAST_BYTES
        )

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        weigh: DataFrame | None = None,
    ) -> DataFrame:
        if self.is_small:
            return rows.join(broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, how, weigh=weigh)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a single-use ``LookupTable``."""
    return LookupTable(table).join(rows, keys, how, weigh=weigh)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, **join_options
) -> DataFrame:
    """Add group aggregates to each row, using ``salted_join`` with ``join_options`` instead of a window."""
    return salted_join(rows, rows.groupBy(*keys).agg(*aggregates), keys, **join_options)


def cluster_by(
    rows: DataFrame, keys: Sequence[str], weigh: DataFrame | None = None
) -> DataFrame:
    """Repartition ``rows`` for a write to many small folders: one file per key, or several for a hot key.

    Uses all shuffle partitions regardless of data size, since folder creation dominates the cost.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = _salt_buckets_per_key(rows, keys, weigh)
    if num_buckets is None:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(num_partitions, *keys, _salt(rows, num_buckets))


def rebalance_by(
    rows: DataFrame, keys: Sequence[str], weigh: DataFrame | None = None
) -> DataFrame:
    """Rebalance ``rows`` by key for a large write, salting hot keys. Data size determines the partition count."""
    num_buckets = _salt_buckets_per_key(rows, keys, weigh)
    if num_buckets is None:
        return rows.hint("rebalance", *keys)
    return (
        rows.withColumn("_salt", _salt(rows, num_buckets))
        .hint("rebalance", *keys, "_salt")
        .drop("_salt")
    )


def _salt_buckets_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    weigh: DataFrame | None = None,
    min_slice_rows: int | None = None,
) -> Column | None:
    """Return the number of salt buckets each row's key needs to balance the tasks, or None if no salting is needed."""
    if min_slice_rows is None and has_small_inputs(rows):
        return None
    min_bucket_rows = min_slice_rows or _get_int_setting(rows, MIN_ROWS_PER_SALT_BUCKET)
    key_hash = xxhash64(*keys)
    stats_df = rows if weigh is None else weigh
    weight = col(WEIGHT_COLUMN) if WEIGHT_COLUMN in stats_df.columns else lit(1)
    counts = (
        stats_df.withColumn("key_hash", key_hash)
        .rollup("key_hash")
        .agg(F.sum(weight).alias("count"))
    )
    # Fewer than total_buckets keys can exceed the bucket size, so the limit never drops a hot key.
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    top_keys = (
        counts.filter(col("count") > min_bucket_rows)
        .orderBy(desc("count"))
        .limit(total_buckets + 1)
    )
    rows_by_key = dict(top_keys.collect())
    # The entry with a null key is the rollup's grand total.
    total_rows = rows_by_key.pop(None, 0)
    bucket_rows = max(min_bucket_rows, total_rows / total_buckets)
    hot_key_buckets = {
        key: math.ceil(count / bucket_rows)
        for key, count in rows_by_key.items()
        if count > bucket_rows
    }
    if not hot_key_buckets:
        return None
    bucket_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_key_buckets.items())})"
    )
    return when(
        key_hash.isin(list(hot_key_buckets)), element_at(bucket_map, key_hash)
    ).otherwise(1)


def _salt(rows: DataFrame, num_buckets: Column) -> Column:
    """A row's slice. Its content spreads the rows of one task, and its task spreads the copies of one row."""
    hashable_cols = [
        quoted_name(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_hash = F.hash(*hashable_cols).cast("bigint") + spark_partition_id()
    return when(num_buckets > 1, pmod(salt_hash, num_buckets).cast("int")).otherwise(0)


def _get_int_setting(rows: DataFrame, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(rows.sparkSession.conf.get(name, str(default)))
