"""Tests for crawling, migrating and cutting over tables in the session catalog."""

import threading

import pytest
from pyspark.sql.functions import col

from lakeferry.functions.locations import in_container_folder, under_folder
from lakeferry.operators.audits import AuditStore
from lakeferry.operators.catalog_copy import CatalogCopy
from lakeferry.plans.live_catalog import migrate_catalog
from lakeferry.sources import requests
from lakeferry.sources.catalog import crawl_catalog
from lakeferry.sources.literals import local_rows
from tests.support import (
    count_rows_by_value,
    read_file_contents,
    make_launch,
    to_sorted_tuples,
)

SITES = ["007", "7", "a/b=c", "it's 50%", None]


@pytest.fixture
def source(spark, shop_database, tmp_path):
    """Yield the directory of a database with partitioned, ORC, CSV and misnamed tables, plus a view."""
    source_dir = tmp_path / "source"
    records = [{"Location": i, "site": site} for i, site in enumerate(SITES)]
    df = local_rows(spark, records, "Location int, site string")
    df.write.partitionBy("site").saveAsTable(f"{shop_database}.tbl_sales")
    df.write.format("orc").option("path", f"{source_dir}/two words 50%").saveAsTable(
        f"{shop_database}.tbl_stock"
    )
    df.write.format("csv").saveAsTable(f"{shop_database}.tbl_text")
    df.write.saveAsTable(f"{shop_database}.stg_misnamed")
    spark.sql(f"CREATE VIEW {shop_database}.vw_one AS SELECT 1 AS one")
    df.createOrReplaceTempView("tbl_temporary")
    yield source_dir
    spark.catalog.dropTempView("tbl_temporary")


@pytest.fixture
def migrate(spark, source, tmp_path):
    def run_migration(**launch_params):
        audits = AuditStore(spark, f"{tmp_path}/audits")
        location_mapper = under_folder(f"{tmp_path}/it's the target")
        return migrate_catalog(
            databases(spark, "shop_bronze", "absent"),
            make_launch(**launch_params),
            audits,
            location_mapper,
        )

    return run_migration


def databases(spark, *names):
    return local_rows(spark, [{"db_name": name} for name in names], "db_name string")


def count_rows_from_target(spark, table_name):
    return (
        spark.table(table_name)
        .filter(col("_metadata.file_path").contains("target/"))
        .count()
    )


def test_crawl_returns_failed_lookups_as_error_rows(spark, source):
    snapshot_df = crawl_catalog(
        databases(spark, "shop_bronze", "shop_bronze", "absent")
    )
    assert to_sorted_tuples(
        snapshot_df, "table_name", "table_format", "table_location", "partition_columns"
    ) == [
        (None, None, None, None),
        ("stg_misnamed", "parquet", f"file:{source}/stg_misnamed", []),
        ("tbl_sales", "parquet", f"file:{source}/tbl_sales", ["site"]),
        ("tbl_stock", "orc", f"file:{source}/two words 50%", []),
        ("tbl_text", "csv", f"file:{source}/tbl_text", []),
        ("vw_one", None, None, None),
    ]
    assert (
        "SCHEMA_NOT_FOUND" in snapshot_df.filter("db_name = 'absent'").first().db_error
    )
    assert (
        "is a view" in snapshot_df.filter("table_name = 'vw_one'").first().detail_error
    )


def test_table_details_are_not_serialized_through_python(
    spark, shop_database, monkeypatch
):
    assert to_sorted_tuples(
        crawl_catalog(databases(spark, shop_database)), "table_name", "db_error"
    ) == [(None, None)]
    spark.sql(f"CREATE TABLE {shop_database}.tbl_plain (id int) USING parquet")
    original_local_rows = requests.local_rows
    captured_records = []

    def spy_local_rows(session, records, schema):
        captured_records.extend(records)
        return original_local_rows(session, records, schema)

    monkeypatch.setattr(requests, "local_rows", spy_local_rows)
    snapshot_df = crawl_catalog(databases(spark, shop_database, "absent"))
    assert to_sorted_tuples(snapshot_df, "db_name", "full_name", "table_format") == [
        ("absent", None, None),
        (shop_database, f"{shop_database}.tbl_plain", "parquet"),
    ]
    assert {record["db_name"] for record in captured_records} == {"absent"}


def test_corrupt_table_does_not_block_others_and_is_retried_on_rerun(source, migrate):
    # Simulate a corrupt data file.
    corrupt_file = source / "tbl_sales/site=7/damaged.parquet"
    corrupt_file.write_text("not a Parquet file")
    original_contents = read_file_contents(source)

    first_run = migrate()
    assert to_sorted_tuples(
        first_run.report, "full_name", "outcome", "source_count", "target_count"
    ) == [
        ("shop_bronze.tbl_sales", "copy_error", None, None),
        ("shop_bronze.tbl_stock", "copied", 5, 5),
        ("shop_bronze.tbl_text", "other_format", None, None),
    ]
    assert to_sorted_tuples(first_run.absent_databases, "db_name") == [("absent",)]
    assert read_file_contents(source) == original_contents

    corrupt_file.unlink()
    assert to_sorted_tuples(
        migrate(mode="uncloned").report, "full_name", "status", "target_count"
    ) == [("shop_bronze.tbl_sales", "cloned", 5)]


def test_skips_table_already_at_target_location(spark, source, tmp_path):
    original_contents = read_file_contents(source)
    audits = AuditStore(spark, f"{tmp_path}/audits")
    migration = migrate_catalog(
        databases(spark, "shop_bronze"),
        make_launch(),
        audits,
        lambda _, location_col: col(location_col),
    )
    assert to_sorted_tuples(migration.report, "outcome") == [
        ("done_before",),
        ("done_before",),
        ("other_format",),
    ]
    assert read_file_contents(source) == original_contents


def test_partition_with_custom_location_survives_cutover_rerun_and_rollback(
    spark, source, migrate, tmp_path
):
    spark.sql("SELECT explode(array(8, 9)) AS Location").write.parquet(
        f"{tmp_path}/away"
    )
    spark.sql(
        f"ALTER TABLE shop_bronze.tbl_sales PARTITION (site = '7') SET LOCATION '{tmp_path}/away'"
    )
    original_rows = count_rows_by_value(spark.table("shop_bronze.tbl_sales"))
    original_files = sorted(spark.table("shop_bronze.tbl_sales").inputFiles())
    migrate().switch()
    assert count_rows_from_target(spark, "shop_bronze.tbl_sales") == len(SITES) + 1
    assert count_rows_by_value(spark.table("shop_bronze.tbl_sales")) == original_rows

    rerun = migrate()
    audit_rows = to_sorted_tuples(
        rerun.report,
        "full_name",
        "outcome",
        "source_location",
        "target_count",
        "files_copied",
    )
    assert audit_rows[0] == (
        "shop_bronze.tbl_sales",
        "done_before",
        f"file:{source}/tbl_sales",
        len(SITES) + 1,
        0,
    )
    for _ in range(2):
        rerun.roll_back()
        assert (
            sorted(spark.table("shop_bronze.tbl_sales").inputFiles()) == original_files
        )
    assert spark.catalog.getDatabase("shop_bronze").locationUri.endswith("/source")


def test_tables_sharing_a_location_are_copied_once_across_runs(
    spark, shop_database, tmp_path
):
    spark.range(3).coalesce(1).write.option("path", f"{tmp_path}/source/t").saveAsTable(
        f"{shop_database}.tbl_one"
    )
    spark.catalog.createTable(f"{shop_database}.tbl_two", f"{tmp_path}/source/t")
    audits = AuditStore(spark, f"{tmp_path}/audits")
    location_mapper = in_container_folder(f"file:{tmp_path}", "new")

    def run_migration():
        return migrate_catalog(
            databases(spark, shop_database),
            make_launch(),
            audits,
            location_mapper,
            2,
            f"{tmp_path}/new",
        )

    with pytest.raises(FileNotFoundError, match="target container"):
        run_migration()
    (tmp_path / "new").mkdir()
    for expected_file_counts in (0, 1), (1, 0):
        metrics = to_sorted_tuples(
            run_migration().report,
            "target_location",
            "files_kept",
            "files_copied",
            col("seconds") > 0,
        )
        assert (
            metrics
            == [(f"file:{tmp_path}/new/source/t", *expected_file_counts, True)] * 2
        )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/new/source/t")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_missing_source_file_is_skipped_and_recorded(spark, shop_database, tmp_path):
    spark.range(4, numPartitions=2).write.saveAsTable(f"{shop_database}.tbl_sales")
    spark.table(f"{shop_database}.tbl_sales").count()
    missing_file, _ = tmp_path.glob("source/tbl_sales/*.parquet")
    missing_file.unlink()
    catalog_copy = CatalogCopy(
        spark, [f"{shop_database}.tbl_sales"], f"{tmp_path}/target"
    )
    outcome = catalog_copy.run_with_repair()
    assert (outcome.attempts, outcome.remedy, outcome.result.target_count) == (
        2,
        "repair_source",
        2,
    )
    assert to_sorted_tuples(catalog_copy.given_up_files.read()) == [
        (missing_file.as_uri(),)
    ]


def test_requests_run_concurrently_with_one_scheduler_pool_per_worker(
    spark, monkeypatch
):
    monkeypatch.setattr(requests, "CHUNK_ROWS", 4)
    barrier = threading.Barrier(3, timeout=60)

    def fetch_scheduler_pool(row):
        barrier.wait()
        return [
            {
                "id": row.id,
                "pool": spark.sparkContext.getLocalProperty("spark.scheduler.pool"),
            }
        ]

    responses_df = requests.fetch_for_each(
        spark.range(9), fetch_scheduler_pool, "id bigint, pool string", workers=3
    )
    assert to_sorted_tuples(responses_df, "id") == [(i,) for i in range(9)]
    assert responses_df.select("pool").distinct().count() == 3
