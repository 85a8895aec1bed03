"""Naming conventions that determine which databases and tables are in scope for a launch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    struct,
    translate,
    when,
)

from lakeferry.functions.values import ColumnOrName, as_column

# Lake naming conventions. Database names have the form DATABASE_PREFIX + sector + '_' + container + suffix.
DATABASE_PREFIX = "fdn_"
SUFFIX_SETS = {
    "prod": ("_bronze", "_bronze_raw", "_bronze_dqerror", "_bronze_raw_dqerror"),
    "dev": (
        "_bronze_dev",
        "_bronze_raw_dev",
        "_bronze_dqerror_dev",
        "_bronze_raw_dqerror_dev",
    ),
}
DEVELOPMENT_SCHEMA = "frmwrkfdn"
EXCLUDED_GROUP_CODE = "DF"
RAW_LAYER = "bronze"
TABLE_PREFIX = "tbl_"
LAKE_FORMAT = "delta"
LOG_FOLDER = "_delta_log"
DEFAULT_MAPPING_MODE = "none"

# Statuses reported by a launch. UNCLONED is also the mode value that reruns failed tables.
CLONED = "cloned"
UNCLONED = "uncloned"


def sector_key(sector_name: ColumnOrName) -> Column:
    """Normalize a sector name for use in database names."""
    return translate(lower(sector_name), "-", "_")


def container_key(container_name: ColumnOrName) -> Column:
    """Normalize a container name for use in database names. Unlike ``sector_key``, this preserves case."""
    return translate(container_name, "-", "_")


def build_suffix_array(*suffix_sets: str) -> Column:
    """Build an array of (suffix_set, suffix) structs for the given sets, defaulting to all sets."""
    return array(
        *(
            struct(lit(name).alias("suffix_set"), lit(suffix).alias("suffix"))
            for name in suffix_sets or SUFFIX_SETS
            for suffix in SUFFIX_SETS[name]
        )
    )


def database_name(
    sector: ColumnOrName, container: ColumnOrName, suffix: ColumnOrName
) -> Column:
    """Build a database name from a ``sector_key``, a ``container_key`` and a suffix."""
    return concat(lit(DATABASE_PREFIX), sector, lit("_"), container, suffix)


def get_suffix_set(schema_name: ColumnOrName) -> Column:
    return when(as_column(schema_name) == DEVELOPMENT_SCHEMA, "dev").otherwise("prod")


def is_rerun_mode(mode: ColumnOrName) -> Column:
    return as_column(mode).rlike(rf"(?i)\A{UNCLONED}\z")


def is_lake_format(table_format: ColumnOrName) -> Column:
    """Check whether the format is ``LAKE_FORMAT``, ignoring case and surrounding whitespace. Null yields false."""
    return coalesce(
        as_column(table_format).rlike(rf"(?iU)\A\s*{LAKE_FORMAT}\s*\z"), lit(False)
    )


def is_permanent() -> Column:
    return ~col("is_temporary")


def is_eligible() -> Column:
    """Check migration eligibility: a table must be permanent and, in a raw-layer database, have ``TABLE_PREFIX``."""
    in_raw_layer = col("db_name").rlike(f"(?i){RAW_LAYER}")
    return is_permanent() & (
        ~in_raw_layer | col("table_name").rlike(rf"(?i)\A{TABLE_PREFIX}")
    )
