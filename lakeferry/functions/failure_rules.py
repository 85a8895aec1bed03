"""Match error messages to repair rules and normalize them by masking identifiers and numbers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from lakeferry.functions.values import ColumnOrName, as_column

REPAIR_SOURCE = "repair_source"
CLEAR_TARGET = "clear_target"
NO_REMEDY = "none"

# Matches a token containing a digit, slash or underscore. Anchored and possessive to avoid backtracking on long tokens.
VARIABLE_TOKEN_PATTERN = r"(?<![^ \t\r\n])[^ \t\r\n0-9/_]*+[0-9/_][^ \t\r\n]*"


class RepairRule(NamedTuple):
    phrase: str
    remedy: str


# Substrings of Delta Lake errors that have a known remedy. The first matching rule takes precedence.
REPAIR_RULES = (
    RepairRule(
        "Tried to clone a version of the table where files have been deleted manually or by VACUUM",
        REPAIR_SOURCE,
    ),
    RepairRule("Changing column mapping mode from", CLEAR_TARGET),
    RepairRule(
        "java.util.concurrent.ExecutionException: java.io.FileNotFoundException",
        CLEAR_TARGET,
    ),
    RepairRule(
        "A concurrent transaction has written new data since the current transaction read the table ",
        CLEAR_TARGET,
    ),
)


def match_repair_rule(error: ColumnOrName) -> Column:
    """Return the 1-based index of the first matching rule in ``REPAIR_RULES``, or 0 if none matches."""
    error = as_column(error)
    matches = (
        when(error.contains(rule.phrase), rule_number)
        for rule_number, rule in enumerate(REPAIR_RULES, 1)
    )
    return coalesce(*matches, lit(0))


def get_remedy(rule_number: ColumnOrName) -> Column:
    """Look up the remedy for a rule number returned by ``match_repair_rule``."""
    return get(
        lit([NO_REMEDY, *(rule.remedy for rule in REPAIR_RULES)]),
        as_column(rule_number),
    )


def error_signature(error: ColumnOrName) -> Column:
    """Normalize an error's first line for grouping by cause: collapse whitespace and mask variable tokens with '*'."""
    first_line = substring_index(coalesce(error, lit("")), "\n", 1)
    return regexp_replace(
        trim(regexp_replace(first_line, r"[ \t\r]+", " ")), VARIABLE_TOKEN_PATTERN, "*"
    )


def extract_static_fragments(error: ColumnOrName) -> Column:
    """Return the distinct verbatim substrings between variable tokens in the full error message."""
    fragments = split(
        coalesce(error, lit("")), rf"{VARIABLE_TOKEN_PATTERN}|[^\S ]| {{2,}}"
    )
    return array_distinct(
        array_remove(transform(fragments, lambda fragment: trim(fragment)), "")
    )
