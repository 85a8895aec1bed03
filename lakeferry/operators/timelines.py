"""Running aggregates and as-of lookups per key that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lakeferry.functions.values import ColumnOrName, as_column, time_bucket, sum_or_zero
from lakeferry.workspace import materialize

TIME_BLOCK = timedelta(hours=1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block_id: Column,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    wanted: Column | None = None,
) -> DataFrame:
    """Replace the ``sums`` and ``maxima`` columns with their running values per ``keys``, ordered by ``order_by``.

    ``block_id`` splits each key's rows into blocks and must be non-decreasing in ``order_by``. Each block is
    scanned independently and combined with the aggregates of the preceding blocks, so the only window over an
    entire key sees one row per block. ``wanted`` filters the output; blocks with no matching rows are skipped.
    """
    wanted = lit(True) if wanted is None else wanted
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block_id)
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(
        *(
            agg_func(name).over(preceding_blocks).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    carry_df = (
        blocked_df.groupBy(*block_keys)
        .agg(
            F.max(wanted).alias("_wanted"),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        )
        .select(*block_keys, "_wanted", carry.alias("_carry"))
        .filter("_wanted")
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: F.sum(name).over(block_window) + coalesce(f"_carry.{name}", lit(0))
        for name in sums
    }
    running_cols |= {
        name: greatest(F.max(name).over(block_window), f"_carry.{name}")
        for name in maxima
    }
    return (
        blocked_df.join(carry_df, block_keys)
        .withColumns(running_cols)
        .filter(wanted)
        .select(*df.columns)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a ``position`` column with the 1-based row number per key, ordered by ``order_by``.

    Use this when the sort order has no natural blocks. Range partitioning creates evenly sized blocks, and
    is materialized because its sampled boundaries would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    increments = partitioned.withColumn("position", lit(1))
    return with_running_aggregates(
        increments, keys, order_by, col("_range"), sums=["position"]
    ).drop("_range")


def with_totals_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    as_of_times: Mapping[str, ColumnOrName],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add one struct per named timestamp to each distinct row, aggregating its key's events as of that time.

    ``events`` must contain ``key``, a timestamp ``at`` and the ``sums`` and ``maxima`` columns. The as-of time
    is inclusive. Lookup timestamps are unioned into the event timeline and resolved from its running
    aggregates, so the cost scales with rows + events rather than rows * events.
    """
    structs = [
        struct(lit(name).alias("_name"), as_column(ts).alias("at"))
        for name, ts in as_of_times.items()
    ]
    lookups = df.select("*", inline(array(*structs)))
    timeline = (
        events.select(key, "at", *sums, *maxima)
        .unionByName(
            lookups.select(key, "at", lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .groupBy(key, "at")
        .agg(
            F.max("_asked").alias("_asked"),
            *(sum_or_zero(name).alias(name) for name in sums),
            *(F.max(name).alias(name) for name in maxima),
        )
    )
    block_id = time_bucket("at", TIME_BLOCK)
    totals = with_running_aggregates(
        timeline,
        [key],
        ["at"],
        block_id,
        sums=sums,
        maxima=maxima,
        wanted=col("_asked"),
    )
    joined = lookups.join(totals, [key, "at"])

    def build_totals_struct(label: str) -> Column:
        matches_label = col("_name") == label
        return struct(
            *(
                F.max(when(matches_label, col(name))).alias(name)
                for name in (*sums, *maxima)
            )
        )

    return joined.groupBy(*df.columns).agg(
        *(build_totals_struct(label).alias(label) for label in as_of_times)
    )
