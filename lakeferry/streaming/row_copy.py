"""Stream rows to the target while ingestion into the sources continues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeferry.functions.values import quoted_name
from lakeferry.sources.storage import escape_glob
from lakeferry.streaming.job import StreamJob


class RowCopy(StreamJob):
    """Appends every row to a partitioned target, without state or shuffle.

    Spark's file sink commits each completed micro-batch to a metadata log that readers consult. Readers never
    see files from a partially written batch, and a replayed batch is committed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        super().__init__(spark, folder)
        self.schema = schema
        self.partition_by = partition_by
        self.target = f"{folder}/target"

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.target)
        )

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(escape_glob(self.target))
        return df.select(*map(quoted_name, self.schema.names))
