"""Tests for migrating an exported lake: full runs, reruns, crash recovery and the cutover script."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index
from lakeferry.operators.audits import build_audit_rows
from lakeferry.plans.migration import MigrationStore, build_launch_cutover, run_launch
from lakeferry.plans.switch import apply_cutover
from lakeferry.queries.defaults import FILLED_CONTAINER
from lakeferry.queries.migration import REFRESHED_FILES_SQL, migration_refresh
from tests.small_lake import DATABASE, SOURCE, TARGET, make_small_tables, table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    count_rows_by_value,
    read_file_contents,
    create_df,
    make_launch,
    scanned_paths,
    stop_before_publishing,
    to_sorted_tuples,
    write_lake,
)

OUTCOMES = [
    ("tbl_damaged", "repaired", "cloned", 3, 1),
    ("tbl_empty", "copied", "cloned", 0, 0),
    ("tbl_locked", "detail_error", "uncloned", None, None),
    ("tbl_mounted", "bad_location", "uncloned", None, None),
    ("tbl_text", "other_format", "cloned", None, None),
    ("tbl_twin", "copied", "cloned", 3, 3),
    ("tbl_unlogged", "no_mapping", "uncloned", None, None),
    ("tbl_whole", "copied", "cloned", 3, 3),
]


@pytest.fixture
def lake(spark, tmp_path):
    return write_lake(spark, tmp_path / "lake", **make_small_tables())


@pytest.fixture
def site(spark, tmp_path):
    return MigrationStore(spark, f"{tmp_path}/site")


def outcomes(report_df):
    named_df = report_df.withColumn("name", substring_index("full_name", ".", -1))
    return to_sorted_tuples(
        named_df, "name", "outcome", "status", "source_count", "target_count"
    )


def test_full_run_copies_and_audits_without_modifying_source(spark, lake, site):
    original_contents = read_file_contents(lake.folder)
    report_df = run_launch(lake, site, make_launch())

    assert outcomes(report_df) == OUTCOMES
    expected_df = lake.rows.filter(col("table_location") == f"{SOURCE}/whole").drop(
        "table_location"
    )
    assert count_rows_by_value(
        spark.read.parquet(site.copies.path(f"{TARGET}/whole"))
    ) == count_rows_by_value(expected_df)
    assert to_sorted_tuples(site.copies.read(f"{TARGET}/damaged"), "record_id") == [
        (2,)
    ]
    empty_df = spark.read.parquet(site.copies.path(f"{TARGET}/empty"))
    assert (empty_df.dtypes, empty_df.count()) == (expected_df.dtypes, 0)
    with pytest.raises(FileNotFoundError):
        site.copies.read(f"{TARGET}/misnamed")

    errors = dict(
        to_sorted_tuples(site.audits.read_audit("uncloned"), "outcome", "error_reason")
    )
    assert errors["detail_error"] == "may not describe"
    assert "tbl_unlogged" in errors["no_mapping"]
    statement = (
        f"CREATE OR REPLACE TABLE delta.`{TARGET}/whole` CLONE delta.`{SOURCE}/whole`"
    )
    assert (statement,) in to_sorted_tuples(report_df, "copy_statement")
    assert read_file_contents(lake.folder) == original_contents


def test_rerun_after_crash_or_success_is_idempotent(lake, site):
    with stop_before_publishing("cloned"), pytest.raises(SimulatedCrash):
        run_launch(lake, site, make_launch())
    for _ in range(2):
        assert outcomes(run_launch(lake, site, make_launch())) == OUTCOMES
    assert outcomes(site.audits.read()) == OUTCOMES
    assert site.copies.read(f"{TARGET}/whole").count() == 3
    assert to_sorted_tuples(
        site.audits.read().agg(F.sum("files_kept"), F.sum("files_copied"))
    ) == [(3, 0)]


def test_catalog_table_reads_from_target_after_cutover(spark, lake, site, tmp_path):
    full_run = make_launch()
    cutover_df = build_launch_cutover(
        lake, full_run, run_launch(lake, site, full_run), site.copies
    )
    spark.sql(f"CREATE DATABASE {DATABASE} LOCATION '{tmp_path}/catalog'")
    try:
        spark.sql(
            f"CREATE TABLE {DATABASE}.tbl_whole (record_id BIGINT) USING parquet LOCATION '{tmp_path}/old'"
        )
        apply_cutover(
            cutover_df.filter(col("object_name").endswith("tbl_whole")), dry_run=False
        )
        assert to_sorted_tuples(spark.table(f"{DATABASE}.tbl_whole")) == [
            (None,),
            (1,),
            (1,),
        ]
    finally:
        spark.sql(f"DROP DATABASE {DATABASE} CASCADE")


def test_write_failure_is_audited_and_does_not_block_other_tables(lake, site):
    blocked_path = Path(site.copies.path(f"{TARGET}/damaged").removeprefix("file:"))
    blocked_path.parent.mkdir(parents=True)
    blocked_path.write_text("a file where the folder should be, made up for the test")
    report_df = run_launch(lake, site, make_launch())
    assert outcomes(report_df) == [
        ("tbl_damaged", "copy_error", "uncloned", None, None),
        *OUTCOMES[1:],
    ]
    assert (
        blocked_path.name
        in site.audits.read_audit("uncloned")
        .filter("outcome = 'copy_error'")
        .first()
        .error_reason
    )


def test_refresh_syncs_only_changed_files_and_requires_target_container(
    spark, site, tmp_path
):
    other_account_location = "abfss://raw@two.example.net/t"
    files_by_location = {
        f"{SOURCE}/t": {"same": (5, 1), "resized": (5, 2), "new": (5, 3)},
        f"{TARGET}/t": {"same": (5, 10), "resized": (4, 20), "gone": (5, 40)},
    }
    entries = [
        (location, name, *file_info)
        for location, files in files_by_location.items()
        for name, file_info in files.items()
    ]
    table_overrides = {
        "catalog_tables": [
            table("tbl_here", f"{SOURCE}/t"),
            table("tbl_elsewhere", other_account_location),
        ],
        "file_log": [
            {"table_location": location}
            for location in (f"{SOURCE}/t", other_account_location)
        ],
        "storage_listing": [
            {"object_path": f"{location}/{name}", "size_bytes": size}
            for location, name, size, _ in entries
        ],
        "lake_rows": [
            dict(table_location=location, file_path=name, record_id=key)
            for location, name, _, key in entries
        ],
    }
    lake = write_lake(spark, tmp_path / "lake", **make_small_tables() | table_overrides)
    for expected_file_counts in (1, 2, 1), (3, 0, 0):
        report_df = run_launch(lake, site, make_launch(), refresh=True)
        metrics = to_sorted_tuples(
            report_df,
            "outcome",
            "status",
            "files_kept",
            "files_copied",
            "files_removed",
        )
        assert metrics == [
            ("no_container", "uncloned", None, None, None),
            ("refreshed", "cloned", *expected_file_counts),
        ]
        assert to_sorted_tuples(site.copies.read(f"{TARGET}/t"), "record_id") == [
            (2,),
            (3,),
            (10,),
        ]
    assert report_df.filter("seconds > 0").count() == 1


@pytest.mark.parametrize("lake_dir", ["sample_dir", "awkward_dir"])
def test_refresh_job_matches_reference_sql(spark, request, lake_dir):
    lake_path = request.getfixturevalue(lake_dir)
    assert_matches_sql(
        migration_refresh(spark, lake_path).drop("seconds"),
        lake_path,
        REFRESHED_FILES_SQL,
    )


def test_refresh_sums_amounts_without_scanning_entire_copy_store(spark, tmp_path):
    tables = make_small_tables()
    tables["storage_listing"].append(
        {"object_path": TARGET.replace("//new@", f"//{FILLED_CONTAINER}@")}
    )
    tables["lake_rows"] = [
        row | {"amount": Decimal("1.25")} for row in tables["lake_rows"]
    ]
    lake = write_lake(spark, tmp_path / "lake", **tables)
    with scanned_paths() as paths:
        report_df = migration_refresh(spark, lake.folder, f"{tmp_path}/site")
    assert to_sorted_tuples(
        report_df.filter(col("full_name").endswith("tbl_whole")), "amount_sum"
    ) == [(Decimal("3.75"),)]
    assert not [path for path in paths if "/copies" in path]


def test_rerun_retries_only_audited_failures_for_run_date(spark, lake, site, tmp_path):
    assert run_launch(lake, site, make_launch(mode="uncloned")).isEmpty()
    run_launch(lake, site, make_launch())
    original_files = site.copies.read(f"{TARGET}/whole").inputFiles()

    repaired_tables = make_small_tables()
    repaired_tables["file_log"].append(
        {"table_location": f"{SOURCE}/unlogged", "entry_type": "meta"}
    )
    lake = write_lake(spark, tmp_path / "mended", **repaired_tables)
    assert site.audits.failures("another day").isEmpty()
    report_df = run_launch(lake, site, make_launch(mode="UnCloned"))

    assert [(name, status) for name, _, status, _, _ in outcomes(report_df)] == [
        ("tbl_locked", "uncloned"),
        ("tbl_mounted", "uncloned"),
        ("tbl_unlogged", "cloned"),
    ]
    assert to_sorted_tuples(site.audits.read().groupBy("status").count()) == [
        ("cloned", 6),
        ("uncloned", 2),
    ]
    assert site.copies.read(f"{TARGET}/whole").inputFiles() == original_files


def test_in_scope_failure_is_retried_despite_later_failure_in_another_database(
    spark, lake, site
):
    rerun = make_launch(mode="uncloned")
    failure = {
        "full_name": f"{DATABASE}.tbl_whole",
        "status": "uncloned",
        "run_date": rerun.run_date,
    }
    failures = [
        failure | {"attempt_id": 1, "db_name": DATABASE.upper()},
        failure | {"attempt_id": 2, "db_name": "x"},
    ]
    site.audits.replace_databases(
        "uncloned", build_audit_rows(create_df(spark, "copy_outcomes", *failures))
    )
    assert outcomes(run_launch(lake, site, rerun)) == [
        ("tbl_whole", "copied", "cloned", 3, 3)
    ]


def test_rerun_report_reads_only_in_scope_audit_partitions(spark, lake, site):
    rerun = make_launch(mode="uncloned")
    failure = {"status": "uncloned", "run_date": rerun.run_date}
    failures = [
        failure | {"db_name": name, "full_name": f"{name}.tbl_whole"}
        for name in (DATABASE, "unrelated")
    ]
    site.audits.replace_databases(
        "uncloned", build_audit_rows(create_df(spark, "copy_outcomes", *failures))
    )
    report_df = run_launch(lake, site, rerun)
    assert outcomes(report_df) == [("tbl_whole", "copied", "cloned", 3, 3)]
    assert {Path(file).parent.name for file in report_df.inputFiles()} == {
        f"by_db_name={DATABASE}"
    }


@pytest.mark.parametrize("container", ["", "a/b", "a@b"])
def test_invalid_target_container_fails_fast(lake, site, container):
    with pytest.raises(ValueError, match="Not a container name"):
        run_launch(lake, site, make_launch(target_container=container))
    assert not Path(site.folder).exists()
