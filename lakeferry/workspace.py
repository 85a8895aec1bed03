"""Scratch space in the cluster's shared folder, where intermediate tables survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeferry.sources.storage import escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/lakeferry/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame that reads them back. ``folder`` must not exist yet."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, so several downstream steps can reuse the result."""
    return write_table(rows, new_scratch_folder(rows.sparkSession, "step"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also compute the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get
