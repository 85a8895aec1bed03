"""Helpers for creating empty DataFrames and small DataFrames from in-memory records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def local_rows(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from ``records``. Missing keys become null, and keys not in ``schema`` are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in spark_schema)
    )
