"""Folder and small-file operations that use the same Hadoop connectors and credentials as Spark's own I/O."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with scheme and authority, as it appears in file listings."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isFile()

    def count_files(self, folder: str) -> int:
        return self._files.getContentSummary(self._path(folder)).getFileCount()

    def count_bytes(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def subfolders(self, folder: str) -> list[str]:
        entries = self._files.listStatus(self._path(folder))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> bool:
        return self._files.rename(self._path(source), self._path(target))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def get_hadoop_settings(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Return the session's Hadoop settings whose keys match the regex ``pattern``."""
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getValByRegex(pattern)
    )


def list_objects(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the data files at or under ``paths`` without reading their contents.

    ``object_uri`` matches the value that a scan of the file reports in ``_metadata.file_path``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([escape_glob(path) for path in paths]).select(
        col("path").alias("object_path"),
        col("_metadata.file_path").alias("object_uri"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def list_files(
    spark: SparkSession, folder: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Run ``list_objects`` on ``folder``, or on its entries named in ``only``, adding a relative ``file_path``."""
    root = Storage(spark, folder).qualified(folder).rstrip("/")
    objects_df = list_objects(
        spark, [folder] if only is None else [f"{folder}/{entry}" for entry in only]
    )
    return objects_df.select(
        substr("object_path", lit(len(root) + 2)).alias("file_path"), "*"
    )
