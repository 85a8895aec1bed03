"""Conversions between raw values recorded by launches and typed values."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    unix_micros,
    when,
)

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted_name(*parts: str) -> str:
    """Backtick-quote a column, table or database identifier so it can safely contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Launches record an unknown location as ''."""
    return nullif(text, lit(""))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for anything else."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def sum_or_zero(values: ColumnOrName) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``interval`` that contains ``timestamp``."""
    micros = unix_micros(timestamp)
    interval_micros = lit(interval // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)
