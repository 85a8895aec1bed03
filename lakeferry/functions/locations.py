"""Storage locations: their parts, their place in the target container and the folders around them.

A location is mappable if it reads ``abfss://CONTAINER@HOST`` with an optional ``/PATH``. Its copy stays
on the same host, and the source container becomes the first folder of the target container, so different
sources never share a target. Functions of a mappable location give null for any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from lakeferry.functions.values import ColumnOrName, as_column

SCHEME = "abfss://"
MAPPABLE_LOCATION_PATTERN = rf"(?s)\A{SCHEME}([^/@]+)@([^/@]*\.net)(/.*)?\z"

# Builds the target location of a table or database from its name and location columns.
type Placement = Callable[[str, str], Column]


def is_mappable(location: ColumnOrName) -> Column:
    return as_column(location).rlike(MAPPABLE_LOCATION_PATTERN)


def _extract_location_part(location: ColumnOrName, group_index: int) -> Column:
    return when(
        is_mappable(location),
        regexp_extract(location, MAPPABLE_LOCATION_PATTERN, group_index),
    )


def extract_container(location: ColumnOrName) -> Column:
    return _extract_location_part(location, 1)


def extract_host(location: ColumnOrName) -> Column:
    return _extract_location_part(location, 2)


def container_root(location: ColumnOrName) -> Column:
    return concat(
        lit(SCHEME),
        extract_container(location),
        lit("@"),
        extract_host(location),
        lit("/"),
    )


def extract_account(location: ColumnOrName) -> Column:
    return substring_index(extract_host(location), ".", 1)


def extract_path(location: ColumnOrName) -> Column:
    """Return the full path after the host, even if it also contains '@' or '.net'."""
    return _extract_location_part(location, 3)


def target_location(location: ColumnOrName, container: str) -> Column:
    """Where ``location`` goes in the target container."""
    host_and_path = regexp_replace(location, MAPPABLE_LOCATION_PATTERN, "@$2/$1$3")
    return when(
        is_mappable(location), concat(lit(SCHEME), lit(container), host_and_path)
    )


def in_container(container: str) -> Placement:
    """Return a placement that maps locations with ``target_location``."""
    return lambda name_col, location_col: target_location(location_col, container)


def in_container_idempotent(container: str) -> Placement:
    """Like ``in_container``, but leave locations already in the target container unchanged."""

    def resolve_target(name_col: str, location_col: str) -> Column:
        is_in_target = extract_container(location_col) == container
        return when(is_in_target, col(location_col)).otherwise(
            target_location(location_col, container)
        )

    return resolve_target


def under_folder(root: str) -> Placement:
    """Return a placement that maps to ``root/database/table``, for storage without containers."""
    return lambda name_col, location_col: child_path(
        lit(root.rstrip("/")), translate(name_col, ".", "/")
    )


def in_container_folder(root: str, container: str) -> Placement:
    """Return a placement that maps ``root/PATH`` to ``root/container/PATH``, for storage using folders as containers.

    ``root`` must use the same URI format as catalog locations. Locations already in the container are unchanged.
    """
    container_folder = f"{root}/{container}"

    def resolve_target(name_col: str, location_col: str) -> Column:
        path = col(location_col)
        target_path = child_path(
            lit(container_folder), relative_path(location_col, lit(root))
        )
        return when(path.startswith(f"{container_folder}/"), path).when(
            path.startswith(f"{root}/"), target_path
        )

    return resolve_target


def child_path(folder: ColumnOrName, rel_path: ColumnOrName) -> Column:
    return concat(folder, lit("/"), rel_path)


def quarantine_path(
    folder: ColumnOrName, rel_path: ColumnOrName, run_id: str
) -> Column:
    """Return the per-run quarantine path for a file in ``folder``, under a hidden sibling folder that readers skip."""
    return child_path(
        regexp_replace(folder, r"/([^/]*)\z", f"/_replaced/$1/{run_id}"), rel_path
    )


def relative_path(path: ColumnOrName, folder: ColumnOrName) -> Column:
    """Strip the leading ``folder`` and slash from ``path``."""
    return substr(path, length(folder) + 2)


def _count_slashes(text: ColumnOrName) -> Column:
    return length(text) - length(replace(text, lit("/")))


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of ``path`` before its last slash, or null if it has no slash."""
    return when(as_column(path).contains("/"), regexp_extract(path, r"(?s)\A(.*)/", 1))


def path_prefixes(folder: ColumnOrName) -> Column:
    """Return every prefix of ``folder`` that ends before a slash, shortest first, followed by ``folder`` itself."""
    return transform(
        sequence(lit(1), _count_slashes(folder) + 1),
        lambda depth: call_function(
            "substring_index", as_column(folder), lit("/"), depth
        ),
    )


def strip_trailing_slashes(location: ColumnOrName) -> Column:
    return rtrim(location, lit("/"))


def is_hidden(rel_path: ColumnOrName) -> Column:
    """Check whether any path segment starts with '_' or '.'. Readers skip such files and folders."""
    return as_column(rel_path).rlike(r"(\A|/)[_.]")
