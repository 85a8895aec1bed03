"""Resolve the candidate databases for a launch from the metadata.

A scope has the columns ``type_of_data``, ``sector_name``, ``container_name`` and ``business_group_id``.
Its candidates are the database names built from every combination of its sectors, its containers and a suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    substr,
    when,
)

from lakeferry.functions import naming
from lakeferry.operators.skew import lookup_join, salted_join
from lakeferry.sources.lake import Metadata

SCOPE_COLUMNS = ("type_of_data", "sector_name", "container_name", "business_group_id")


def resolve_scope(metadata: Metadata, type_of_data: str | None = None) -> DataFrame:
    """Return the scope for ``type_of_data``, or for all types if it is None.

    An asset is in scope if it has a configuration, a known sector, group and target, and its group is not
    marked as excluded. A group with a null code is not excluded.
    """
    type_col = col("type_of_data")
    targets = metadata.targets.filter(
        type_col.isNotNull() if type_of_data is None else type_col == type_of_data
    )
    groups = metadata.groups.filter(
        ~col("group_code").eqNullSafe(naming.EXCLUDED_GROUP_CODE)
    )
    assets = (
        metadata.assets.join(targets, "target_id")
        .join(groups, "business_group_id", "left_semi")
        .join(metadata.sectors, "sector_id")
    )
    return (
        salted_join(metadata.configs, assets, ["asset_id"])
        .select(*SCOPE_COLUMNS)
        .distinct()
    )


def find_excluded_assets(metadata: Metadata, type_of_data: str) -> DataFrame:
    """Return the assets that yield no database name for ``type_of_data``, each with the first matching reason."""
    container_counts = metadata.configs.groupBy("asset_id").agg(
        count_distinct("container_name").alias("containers")
    )
    match_flag = lit(True)
    assets = (
        metadata.assets.withColumn("registered", match_flag)
        .join(
            metadata.sectors.withColumn("has_sector", match_flag), "sector_id", "left"
        )
        .join(
            metadata.groups.withColumn("has_group", match_flag),
            "business_group_id",
            "left",
        )
        .join(
            metadata.targets.withColumn("has_target", match_flag), "target_id", "left"
        )
    )
    reason = (
        when(isnull("registered"), "unknown_asset")
        .when(isnull("has_sector"), "no_sector")
        .when(isnull("has_group"), "no_group")
        .when(isnull("has_target"), "no_target")
        .when(~col("type_of_data").eqNullSafe(type_of_data), "other_type")
        .when(col("group_code") == naming.EXCLUDED_GROUP_CODE, "excluded_group")
        .when(isnull("containers"), "no_config")
        .when(isnull("sector_name") | (col("containers") == 0), "unnamed")
    )
    return (
        assets.join(container_counts, "asset_id", "full")
        .select(
            "asset_id",
            reason.alias("reason"),
            coalesce("containers", lit(0)).alias("containers"),
        )
        .filter(isnotnull("reason"))
    )


def generate_candidate_databases(scope: DataFrame, *suffix_sets: str) -> DataFrame:
    """Generate the candidate names per type of data and suffix set; ``spellings`` > 1 marks a name collision.

    Only needed by reports that list missing databases. Each container is repeated once per sector of its
    type, and sectors come from a short master list, so the output is linear in the number of containers.
    The sectors are the broadcast side of the join, so the containers stay distributed.
    """
    sectors, containers = _get_name_parts(scope)
    return (
        lookup_join(containers, sectors, ["type_of_data"])
        .select("*", inline(naming.build_suffix_array(*suffix_sets)))
        .withColumn("db_name", naming.database_name("sector", "container", "suffix"))
        .groupBy("type_of_data", "suffix_set", "db_name")
        .agg(
            F.sum(col("sector_spellings") * col("container_spellings")).alias(
                "spellings"
            )
        )
    )


def match_candidates(
    db_names: DataFrame, scope: DataFrame, *suffix_sets: str, ignore_case: bool = False
) -> DataFrame:
    """Return (db_name, type_of_data, suffix_set) for each name in ``db_names`` that matches a candidate.

    Avoids a cross join of sectors and containers by splitting each name at every underscore that could
    separate the two and looking up both parts.
    """
    normalize_case = lower if ignore_case else col
    sectors, containers = _get_name_parts(scope)
    return (
        _enumerate_name_splits(
            db_names.select("db_name").distinct(),
            normalize_case("db_name"),
            suffix_sets,
        )
        .join(
            containers.withColumn("container", normalize_case("container")), "container"
        )
        .join(sectors, ["type_of_data", "sector"])
        .select("db_name", "type_of_data", "suffix_set")
        .distinct()
    )


def get_database_owners(scope: DataFrame, *suffix_sets: str) -> DataFrame:
    """Return the candidates whose sector and container come from the same asset, with its business group."""
    db_name = naming.database_name(
        naming.sector_key("sector_name"),
        naming.container_key("container_name"),
        "suffix",
    )
    return (
        scope.dropna(subset=["sector_name", "container_name"])
        .select("*", inline(naming.build_suffix_array(*suffix_sets)))
        .select("business_group_id", db_name.alias("db_name"))
        .distinct()
    )


def _get_name_parts(scope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``sector`` and ``container`` keys per type of data, each with its count of distinct raw names.

    Both are derived from a single pass over the scope.
    """
    key_funcs = {"sector": naming.sector_key, "container": naming.container_key}
    part_structs = (
        struct(
            lit(part).alias("part"),
            key_func(f"{part}_name").alias("key"),
            col(f"{part}_name").alias("text"),
        )
        for part, key_func in key_funcs.items()
    )
    name_parts = scope.select("type_of_data", inline(array(*part_structs))).filter(
        isnotnull("text")
    )
    return tuple(
        name_parts.filter(col("part") == part)
        .groupBy("type_of_data", col("key").alias(part))
        .agg(count_distinct("text").alias(f"{part}_spellings"))
        for part in key_funcs
    )


def _enumerate_name_splits(
    db_names: DataFrame, name_col: Column, suffix_sets: tuple[str, ...]
) -> DataFrame:
    """Return every possible split of each name into prefix, sector, '_', container and suffix."""
    prefix_length = len(naming.DATABASE_PREFIX)
    stem = substr(
        name_col,
        lit(prefix_length + 1),
        length(name_col) - length("suffix") - prefix_length,
    )
    return (
        db_names.filter(name_col.startswith(naming.DATABASE_PREFIX))
        .select("db_name", inline(naming.build_suffix_array(*suffix_sets)))
        .filter(name_col.endswith(col("suffix")))
        .select("db_name", "suffix_set", split(stem, "_").alias("words"))
        .filter(size("words") > 1)
        .withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
        .select(
            "db_name",
            "suffix_set",
            array_join(F.slice("words", 1, col("cut")), "_").alias("sector"),
            array_join(F.slice("words", col("cut") + 1, size("words")), "_").alias(
                "container"
            ),
        )
    )
