"""Detect schema and column mapping changes in source tables since their last copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_union,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    transform,
    when,
)

from lakeferry.functions.naming import DEFAULT_MAPPING_MODE
from lakeferry.operators.attempts import get_latest_copies
from lakeferry.operators.commit_log import END_OF_TIME
from lakeferry.operators.timelines import with_totals_as_of


def detect_schema_drift(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per added, dropped or retyped column and per mapping mode change since a table's last copy."""
    definition = struct(
        "commit_version",
        coalesce("mapping_mode", lit(DEFAULT_MAPPING_MODE)).alias("mode"),
        "schema_fields",
    )
    definitions = log.filter(
        (col("entry_type") == "meta") & isnull("file_path")
    ).select(
        col("table_location").alias("source_location"),
        col("committed_at").alias("at"),
        definition.alias("definition"),
    )
    changed_tables = (
        with_totals_as_of(
            get_latest_copies(outcomes, "source_location", "started_at"),
            definitions,
            "source_location",
            {"copied": "started_at", "now": lit(END_OF_TIME)},
            maxima=["definition"],
        )
        .select(
            "full_name",
            col("copied.definition").alias("old"),
            col("now.definition").alias("new"),
        )
        .filter(col("old.commit_version") != col("new.commit_version"))
        .withColumns({f"{side}_names": _field_names(side) for side in ("old", "new")})
    )
    field_names = array_compact(array_union("old_names", "new_names"))
    changes = array_append(
        transform(field_names, _field_change), _mapping_mode_change()
    )
    return changed_tables.select("full_name", inline(changes)).filter(
        isnotnull("change")
    )


def _field_names(side: str) -> Column:
    names = transform(f"{side}.schema_fields", lambda field: lower(field["field_name"]))
    return coalesce(names, array())


def _field_change(item: Column) -> Column:
    old_field, new_field = (
        get(
            f"{side}.schema_fields",
            array_position(f"{side}_names", item).cast("int") - 1,
        )
        for side in ("old", "new")
    )
    change = (
        when(old_field.isNull(), "added")
        .when(new_field.isNull(), "dropped")
        .when(~old_field["field_type"].eqNullSafe(new_field["field_type"]), "retyped")
    )
    return _change_struct(
        change, item, old_field["field_type"], new_field["field_type"]
    )


def _mapping_mode_change() -> Column:
    old_mode = col("old.mode")
    new_mode = col("new.mode")
    return _change_struct(
        when(old_mode != new_mode, "mapping_mode"), lit(""), old_mode, new_mode
    )


def _change_struct(change: Column, item: Column, old: Column, new: Column) -> Column:
    return struct(
        change.alias("change"),
        item.alias("item"),
        old.alias("old_value"),
        new.alias("new_value"),
    )
