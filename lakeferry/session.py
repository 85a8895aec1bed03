"""Spark session setup and tuning for the jobs. None of these settings is required for correctness."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let concurrent table copies share the cluster instead of queueing behind the largest one.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates more classes than the default codegen cache holds, so every wave or batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    local_settings = _local_mode_settings(local_cores) if local_cores else {}
    merged_settings = {**SETTINGS, **local_settings, **(settings or {})}
    return (
        SparkSession.builder.appName("lakeferry")
        .config(map=merged_settings)
        .getOrCreate()
    )


def _local_mode_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        SHUFFLE_PARTITIONS: str(cores),
        # Listing a folder on local disk is faster than launching a Spark task for it.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # The default checkpoint file manager spawns a process for every rename on local disk.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    context = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and context.master.startswith(
        "local"
    ):
        return context.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults``. If the session already sets any of them, none are applied."""
    with _settings_lock:
        applied = (
            {}
            if any(spark.conf.get(key, None) is not None for key in defaults)
            else defaults
        )
        for key, value in applied.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in applied:
                spark.conf.unset(key)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold.

    Inputs of unknown size are treated as large. Does not trigger a Spark job.
    """
    remaining_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while remaining_bytes >= 0 and leaf_nodes.hasNext():
        remaining_bytes -= leaf_nodes.next().computeStats().sizeInBytes()
    return remaining_bytes >= 0
