"""Tests for the CLI commands, run in the shared test Spark session."""

from pathlib import Path

import pytest

from lakeferry import cli
from lakeferry.plans.reporting import HISTORY_TABLES
from lakeferry.queries.index import JOBS
from lakeferry.streaming.commits import FileMirror
from tests.small_lake import DATABASE, SOURCE, TARGET, make_small_tables
from tests.support import timestamp_at, to_sorted_tuples, write_parquet_file, write_lake


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    return lambda command: cli.main(command.split())


def test_migrate_with_failures_exits_1_and_records_outcomes_for_downstream_jobs(
    spark, run, tmp_path, capsys
):
    lake = write_lake(spark, tmp_path / "lake", **make_small_tables())
    command = f"migrate --lake {lake.folder} --site {tmp_path}/site --target-container new --report-to {lake.folder}"
    with pytest.raises(SystemExit, match="is a single file"):
        run(command)
    assert not (tmp_path / "site").exists()

    for table in HISTORY_TABLES:
        Path(lake.path(table)).unlink()
    assert run(command) == 1
    assert ["cloned", "copied", "3"] in [
        line.split() for line in capsys.readouterr().out.splitlines()
    ]
    state_counts_df = (
        JOBS["cutover_readiness"](spark, lake.folder).groupBy("state").count()
    )
    assert to_sorted_tuples(state_counts_df) == [
        ("count_mismatch", 1),
        ("never_copied", 2),
        ("ready", 3),
    ]
    statements_df = spark.read.parquet(f"{tmp_path}/site/cutover/*/statements")
    key_columns = ("kind", "object_name")
    assert to_sorted_tuples(
        JOBS["migration_cutover_script"](spark, lake.folder), *key_columns
    ) == to_sorted_tuples(statements_df, *key_columns)
    table_locations = to_sorted_tuples(
        statements_df.filter("kind = 'table'"), "object_name", "new_location"
    )
    assert [
        spark.read.parquet(location).count() for _, location in table_locations
    ] == [1, 0, 3, 3]
    outcomes_df = lake.outcomes.filter("finished_at > started_at")
    assert [
        files_copied
        for _, files_copied in to_sorted_tuples(
            outcomes_df, "full_name", "files_copied"
        )
    ] == [1, 0, 1, 1]


def test_catalog_is_listed_and_migrated_but_cutover_requires_apply(
    spark, run, shop_database, tmp_path, capsys
):
    spark.range(3).write.saveAsTable(f"{shop_database}.tbl_sales")
    location_args = f"--site {tmp_path}/site --target-container new --target-folder {tmp_path}/target"
    assert (
        run(f"migrate-catalog --database {shop_database} {location_args} --list-only")
        == 0
    )
    expected_line = f"{shop_database}.tbl_sales\tfile:{tmp_path}/source/tbl_sales\t{tmp_path}/target/{shop_database}/tbl_sales"
    assert expected_line in capsys.readouterr().out.splitlines()
    assert [folder.name for folder in tmp_path.iterdir()] == ["source"]

    assert run(f"migrate-catalog --database {shop_database} {location_args}") == 0
    (cutover_script,), (rollback_script,) = tmp_path.glob(
        "site/cutover/*"
    ), tmp_path.glob("site/rollback/*")
    for args, folder in {
        cutover_script: "source",
        f"{cutover_script} --apply": "target",
        f"{rollback_script} --apply": "source",
    }.items():
        assert run(f"cutover {args}") == 0
        sales_df = spark.table(f"{shop_database}.tbl_sales")
        assert sales_df.count() == 3
        assert all(f"{tmp_path}/{folder}/" in file for file in sales_df.inputFiles())


def test_migrate_catalog_selects_databases_from_lake_metadata(
    spark, run, shop_database, tmp_path
):
    lake = write_lake(spark, tmp_path / "lake", **make_small_tables())
    location_args = f"--site {tmp_path}/site --target-container new --target-folder {tmp_path}/target"
    spark.sql(f"CREATE DATABASE {DATABASE} LOCATION '{tmp_path}/in-scope'")
    try:
        for database in (DATABASE, shop_database):
            spark.range(3).write.saveAsTable(f"{database}.tbl_sales")
        assert run(f"migrate-catalog --lake {lake.folder} {location_args}") == 0
    finally:
        spark.sql(f"DROP DATABASE {DATABASE} CASCADE")
    assert [folder.name for folder in (tmp_path / "target").iterdir()] == [DATABASE]


def test_job_accepts_typed_parameters(spark, run, tmp_path):
    log_entries = [
        {"file_path": "early"},
        {
            "file_path": "late",
            "commit_version": 1,
            "committed_at": timestamp_at(days=2),
        },
    ]
    command = f"job snapshot_manifest --lake {write_lake(spark, tmp_path / 'lake', file_log=log_entries).folder}"
    assert (
        run(
            f"{command} --set instant=2025-03-02 --set output={tmp_path}/kept --output {tmp_path}/result"
        )
        == 0
    )
    for folder in ("result", "kept/manifest"):
        assert to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/{folder}"), "file_path"
        ) == [("early",)]
    with pytest.raises(SystemExit, match="It takes: instant, output"):
        run(f"{command} --set moment=2025-03-02")


def test_follow_resumes_stream_from_checkpoint(spark, run, tmp_path):
    for name in "ab":
        entry = {"table_location": SOURCE, "file_path": name}
        write_parquet_file(
            tmp_path / f"lake/file_log.parquet/{name}", "file_log", [entry]
        )
        assert (
            run(
                f"follow file-mirror --lake {tmp_path}/lake --site {tmp_path}/site --target-container new"
            )
            == 0
        )
    mirror = FileMirror(spark, f"{tmp_path}/site/streams/file-mirror", "new")
    assert to_sorted_tuples(mirror.read(), "target_path") == [
        (f"{TARGET}/a",),
        (f"{TARGET}/b",),
    ]


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert not [name for name in JOBS if f"`{name}`" not in readme]
