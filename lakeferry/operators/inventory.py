"""Catalog inventory and scope coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from lakeferry.functions.naming import is_eligible, is_permanent
from lakeferry.operators.scope import (
    generate_candidate_databases,
    match_candidates,
    get_database_owners,
)
from lakeferry.operators.skew import salted_join


def filter_databases_in_scope(
    databases: DataFrame, scope: DataFrame, suffix_set: str
) -> DataFrame:
    """Return the databases whose name exactly matches a candidate."""
    return databases.join(
        match_candidates(databases, scope, suffix_set), "db_name", "left_semi"
    )


def get_eligible_tables(databases: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the tables in ``databases`` that pass the naming rule, joined with their database's columns."""
    return salted_join(tables.filter(is_eligible()), databases, ["db_name"])


def find_databases_without_tables(databases: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the databases that have no eligible tables."""
    return databases.join(
        tables.filter(is_eligible()).select("db_name").distinct(),
        "db_name",
        "left_anti",
    )


def build_preflight_report(databases: DataFrame, tables: DataFrame) -> DataFrame:
    """Preview a launch over ``databases``: one row per eligible table, plus one per database that has none."""
    return (
        get_eligible_tables(databases, tables)
        .unionByName(
            find_databases_without_tables(databases, tables), allowMissingColumns=True
        )
        .select(
            "db_name",
            "full_name",
            "db_location",
            "table_format",
            "table_location",
            "detail_error",
        )
    )


def count_tables_per_database(databases: DataFrame, tables: DataFrame) -> DataFrame:
    """Count the listed, permanent and eligible tables per database, including databases with none."""
    counts = tables.groupBy("db_name").agg(
        count("*").alias("listed_tables"),
        count_if(is_permanent()).alias("permanent_tables"),
        count_if(is_eligible()).alias("eligible_tables"),
    )
    return databases.select("db_name").join(counts, "db_name", "left").fillna(0)


def get_candidate_status(
    scope: DataFrame, suffix_set: str, databases: DataFrame, tables: DataFrame
) -> DataFrame:
    """Classify each candidate database for one type of data as missing, empty, or with or without eligible tables."""
    state = (
        when(isnull("listed_tables"), "missing")
        .when(col("listed_tables") == 0, "empty")
        .when(col("eligible_tables") == 0, "no_match")
        .otherwise("has_tables")
    )
    return (
        generate_candidate_databases(scope, suffix_set)
        .join(count_tables_per_database(databases, tables), "db_name", "left")
        .select("db_name", state.alias("state"), "listed_tables", "eligible_tables")
        .fillna(0)
    )


def classify_scope_coverage(
    scope: DataFrame, databases: DataFrame, tables: DataFrame
) -> DataFrame:
    """Classify how generated names match each database: as intended, by accident, only ignoring case, or not at all."""
    matches_by_type = {
        "paired": get_database_owners(scope),
        "crossed": match_candidates(databases, scope),
        "case_only": match_candidates(databases, scope, ignore_case=True),
    }
    coverage = count_tables_per_database(databases, tables)
    for match_type, matches in matches_by_type.items():
        coverage = coverage.join(
            matches.select("db_name")
            .distinct()
            .withColumn(match_type, lit(match_type)),
            "db_name",
            "left",
        )
    return coverage.select(
        "db_name",
        coalesce(*matches_by_type, lit("unreached")).alias("coverage"),
        col("permanent_tables").alias("table_count"),
    )
