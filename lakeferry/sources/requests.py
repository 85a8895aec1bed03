"""Run per-object catalog requests concurrently on the driver.

Describing a table, starting its copy or altering its location requires the Spark session and cannot run
inside a task. The objects are therefore streamed through a small thread pool, and the results are written in chunks.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from lakeferry.sources.literals import local_rows
from lakeferry.sources.storage import escape_glob
from lakeferry.workspace import new_scratch_folder

WORKERS = 8
CHUNK_ROWS = 10_000


def run_concurrently[Item, Answer](
    spark: SparkSession,
    work: Callable[[Item], Answer],
    items: Iterable[Item],
    workers: int = WORKERS,
) -> Iterator[Answer]:
    """Apply ``work`` to each item as workers become free, yielding results in completion order.

    Each worker submits Spark jobs to its own scheduler pool: fair scheduling shares the cluster between
    pools, whereas jobs within a pool are scheduled FIFO.
    """

    def run_in_scheduler_pool(item: Item) -> Answer:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", threading.current_thread().name
        )
        return work(item)

    with ThreadPoolExecutor(workers, thread_name_prefix="lakeferry") as thread_pool:
        pending = set()
        for item in items:
            if len(pending) == workers:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
            pending.add(
                thread_pool.submit(
                    inheritable_thread_target(spark)(run_in_scheduler_pool), item
                )
            )
        yield from (future.result() for future in as_completed(pending))


def fetch_for_each(
    objects_df: DataFrame,
    fetch_rows: Callable[[Row], Iterable[dict]],
    schema: str,
    workers: int = WORKERS,
) -> DataFrame:
    """Call ``fetch_rows`` for each row of ``objects_df`` and return the results as a materialized DataFrame."""
    spark = objects_df.sparkSession
    results = run_concurrently(spark, fetch_rows, objects_df.toLocalIterator(), workers)
    return materialize_results(spark, itertools.chain.from_iterable(results), schema)


def materialize_results(
    spark: SparkSession, answers: Iterator[dict], schema: str
) -> DataFrame:
    """Write ``answers`` to the shared scratch folder and read them back, buffering at most ``CHUNK_ROWS`` rows."""
    folder = new_scratch_folder(spark, "answers")
    while True:
        chunk = list(itertools.islice(answers, CHUNK_ROWS))
        local_rows(spark, chunk, schema).write.mode("append").parquet(folder)
        if len(chunk) < CHUNK_ROWS:
            return spark.read.schema(schema).parquet(escape_glob(folder))


def format_error(error: Exception) -> str:
    """Format an exception for audit records. The result is never empty."""
    return f"{type(error).__name__}: {error}"
