"""Helpers for running vectorized code over a ``text`` column: per-document mapping and corpus-wide key counting."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Bytes of text that a task processes at a time. Each row adds a fixed overhead, even if its text is empty.
SLICE_BYTES = 1 << 20
ROW_BYTES = 256

# A task merges its buffered counts when they exceed this limit, and flushes them if they still exceed half of it.
MAX_HELD_COUNTS = 1 << 20


def map_texts(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], columns: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``columns`` that ``batch_fn`` returns for each Arrow batch."""
    schema = StructType([*rows.drop("text").schema, *StructType.fromDDL(columns)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *batch_fn(batch)],
                names=schema.names,
            )

    return rows.mapInArrow(map_batches, schema)


def count_keys(
    rows: DataFrame, extract_keys: Callable[[pa.Array], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the ``count`` of each ``key`` that ``extract_keys`` finds in the texts, per integer ``label``.

    Counts are pre-aggregated within each task, so frequent keys do not skew the shuffle.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = defaultdict(list)
        for batch in _slice_batches(batches):
            for label in pc.unique(batch["label"]):
                for keys in extract_keys(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    buffer[label.as_py()].append(
                        np.unique(keys.view(np.int64), return_counts=True)
                    )
                    if _count_buffered_keys(buffer) > MAX_HELD_COUNTS:
                        buffer.update(
                            {
                                label_id: [_merge_counts(partials)]
                                for label_id, partials in buffer.items()
                            }
                        )
                        if _count_buffered_keys(buffer) > MAX_HELD_COUNTS // 2:
                            yield from _flush_counts(buffer)
        yield from _flush_counts(buffer)

    labelled = rows.select(col("label").cast("long"), "text")
    partial_counts = labelled.mapInArrow(
        count_batches, "label long, key long, count long"
    )
    return partial_counts.groupBy("label", "key").agg(F.sum("count").alias("count"))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        boundaries = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)
            # Arrow's pool retains freed memory, which NumPy cannot reuse because it has a separate allocator.
            pa.default_memory_pool().release_unused()


def _count_buffered_keys(buffer: dict[int, list]) -> int:
    return sum(len(keys) for partials in buffer.values() for keys, _ in partials)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _flush_counts(buffer: dict[int, list]) -> Iterator[pa.RecordBatch]:
    while buffer:
        label, partials = buffer.popitem()
        keys, counts = _merge_counts(partials)
        yield pa.record_batch(
            {"label": np.full(len(keys), label, np.int64), "key": keys, "count": counts}
        )
