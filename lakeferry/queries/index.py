"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeferry.queries import (
    audit,
    copying,
    cutover,
    files,
    forecasts,
    migration,
    planning,
    reconcile,
    scope,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        scope,
        planning,
        files,
        copying,
        migration,
        reconcile,
        audit,
        cutover,
        streams,
        forecasts,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
