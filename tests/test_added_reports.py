"""Tests for cutover-related reports, using lakes small enough to compute the expected results by hand."""

from lakeferry.queries import audit, cutover, planning
from tests.small_lake import DATABASE, SOURCE, table
from tests.support import timestamp_at, to_sorted_tuples, write_lake

TARGET = "abfss://unified@one.example.net/raw"


def make_container_rows(
    name: str,
    *,
    switched=("table", "database"),
    stray=False,
    released=None,
    last_commit=0,
) -> dict:
    """Build the rows for a container with one database and one table, which was copied on day 1."""
    source_root = f"abfss://{name}@one.example.net"
    target_root = f"abfss://unified@one.example.net/{name}"
    object_names = {"table": f"{name}.t", "database": name}
    paths = [
        f"{source_root}/t/f",
        f"{source_root}/t/_delta_log/0.json",
        f"{target_root}/t/f",
        *[f"{source_root}/landing/only.csv"] * stray,
    ]
    attempt = {
        "attempt_id": 1,
        "source_count": "3",
        "target_count": "3",
        "started_at": timestamp_at(days=1),
    }
    return {
        "catalog_databases": [{"db_name": name, "db_location": source_root}],
        "catalog_tables": [
            {"full_name": object_names["table"], "table_location": f"{source_root}/t"}
        ],
        "file_log": [
            {
                "table_location": f"{source_root}/t",
                "file_path": "f",
                "committed_at": timestamp_at(days=last_commit),
            }
        ],
        "copy_outcomes": [
            attempt
            | {
                "source_location": f"{source_root}/t",
                "target_location": f"{target_root}/t",
            }
        ],
        "storage_listing": [{"object_path": path, "size_bytes": 7} for path in paths],
        "cutover_log": [
            {
                "kind": kind,
                "object_name": object_names[kind],
                "new_location": target_root,
                "applied": kind in switched,
            }
            for kind in object_names
        ],
        "released_paths": (
            [{"released_path": f"{source_root}/{released}"}] if released else []
        ),
    }


def test_container_retirement_requires_cutover_and_no_unmigrated_data(spark, tmp_path):
    cases = [
        make_container_rows("after"),
        make_container_rows("before", switched=()),
        make_container_rows("database-left", switched=("table",)),
        make_container_rows("released", stray=True, released="landing"),
        make_container_rows("released-cut-short", stray=True, released="land"),
        make_container_rows("stale", last_commit=2),
        make_container_rows("stray", stray=True),
    ]
    lake = write_lake(
        spark,
        tmp_path,
        **{name: [row for case in cases for row in case[name]] for name in cases[0]},
    )
    assert to_sorted_tuples(
        cutover.source_retirement(spark, lake.folder).drop("host")
    ) == [
        ("after", 0, 0, 0, 0, 0, True),
        ("before", 1, 1, 0, 0, 0, False),
        ("database-left", 0, 1, 0, 0, 0, False),
        ("released", 0, 0, 0, 0, 0, True),
        ("released-cut-short", 0, 0, 0, 1, 7, False),
        ("stale", 0, 0, 1, 2, 14, False),
        ("stray", 0, 0, 0, 1, 7, False),
    ]


def test_overlapping_tables_are_grouped_by_outermost_location(spark, tmp_path):
    paths = {"outer": "a", "twin": "a/", "inner": "a/b/c", "prefix_only": "ab"}
    lake = write_lake(
        spark,
        tmp_path,
        catalog_tables=[
            table(name, f"{SOURCE}/{path}") for name, path in paths.items()
        ],
    )
    assert to_sorted_tuples(planning.location_overlap_groups(spark, lake.folder)) == [
        (f"{DATABASE}.inner", f"{SOURCE}/a", "b/c", 3),
        (f"{DATABASE}.outer", f"{SOURCE}/a", "", 3),
        (f"{DATABASE}.twin", f"{SOURCE}/a", "", 3),
    ]


def test_quiet_hour_is_earliest_hour_with_fewest_commits(spark, tmp_path):
    commit_hours = [hour for hour in range(48) if hour % 24 not in (5, 9)] + [5, 9, 62]
    log_entries = [
        {
            "table_location": SOURCE,
            "commit_version": version,
            "committed_at": timestamp_at(hours=hour),
            "file_path": file,
        }
        for version, hour in enumerate(commit_hours)
        for file in "ab"
    ]
    lake = write_lake(
        spark,
        tmp_path,
        catalog_tables=[table("one", SOURCE), table("twin", SOURCE)],
        file_log=log_entries,
    )
    assert to_sorted_tuples(cutover.cutover_quiet_hours(spark, lake.folder)) == [
        (DATABASE, 5, 1, 14, 3)
    ]


def test_target_occupancy_classifies_existing_data_at_each_target(spark, tmp_path):
    names = ("copied", "failed", "foreign", "free", "in_use")
    copy_statuses = {"copied": "cloned", "failed": "uncloned"}
    lake = write_lake(
        spark,
        tmp_path,
        catalog_tables=[
            *(table(f"tbl_{name}", f"{SOURCE}/{name}") for name in names),
            table("x", f"{TARGET}/in_use"),
        ],
        copy_outcomes=[
            {"target_location": f"{TARGET}/{name}", "status": status}
            for name, status in copy_statuses.items()
        ],
        storage_listing=[
            {"object_path": f"{TARGET}/{name}/f", "size_bytes": 7}
            for name in (*names[:3], "freedom")
        ],
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(
            planning.target_occupancy(spark, lake.folder, "unified")
        )
    ] == [
        ("earlier_copy", 1, 7),
        ("failed_copy", 1, 7),
        ("foreign_objects", 1, 7),
        ("nothing", 0, 0),
        ("catalog_table", 0, 0),
    ]


def test_retry_success_rate_counts_only_next_attempt_on_same_table(spark, tmp_path):
    errors_by_table = {
        "a": ["busy 1", "busy 2", None],
        "b": ["denied", "denied"],
        "c": [None, "busy 3"],
    }
    attempts = [
        {
            "full_name": name,
            "attempt_id": ord(name) * 10 + day,
            "run_time": timestamp_at(days=day),
            "error_reason": error,
        }
        | {"status": "uncloned" if error else "cloned"}
        for name, errors in errors_by_table.items()
        for day, error in enumerate(errors)
    ]
    lake = write_lake(spark, tmp_path, copy_outcomes=attempts * 2)
    assert to_sorted_tuples(audit.failure_retry_odds(spark, lake.folder)) == [
        ("busy *", 3, 2, 1, 0.5),
        ("denied", 2, 1, 0, 0),
    ]
