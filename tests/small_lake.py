"""A synthetic lake with one table for each possible migration outcome."""

from __future__ import annotations

DATABASE = "fdn_west_raw_bronze"
EMPTY_DATABASE = "fdn_west_raw_bronze_raw"
SOURCE = "abfss://raw@one.example.net"
TARGET = "abfss://new@one.example.net/raw"


def table(
    name: str, location: str | None, table_format: str | None = "delta", **overrides
) -> dict:
    identifiers = {
        "full_name": f"{DATABASE}.{name}",
        "db_name": DATABASE,
        "table_name": name,
    }
    return (
        identifiers
        | {"table_format": table_format, "table_location": location}
        | overrides
    )


def make_small_tables() -> dict[str, list[dict]]:
    ids_by_file = {
        ("whole", "f"): [1, 1, None],
        ("damaged", "f"): [2],
        ("damaged", "lost"): [3, 4],
        ("misnamed", "f"): [5],
    }
    return {
        "sector_master": [{"sector_id": 1, "sector_name": "West"}],
        "business_group": [{"business_group_id": 1, "group_code": None}],
        "target_master": [{"target_id": 1, "type_of_data": "Non-Enterprise"}],
        "data_asset": [
            {"asset_id": 1, "sector_id": 1, "business_group_id": 1, "target_id": 1}
        ],
        "data_asset_config": [{"asset_id": 1, "container_name": "raw"}],
        "catalog_databases": [
            {"db_name": DATABASE, "db_location": f"{SOURCE}/db"},
            {"db_name": EMPTY_DATABASE, "db_location": "dbfs:/elsewhere"},
        ],
        "catalog_tables": [
            table("tbl_whole", f"{SOURCE}/whole"),
            table("tbl_twin", f"{SOURCE}/whole"),
            table("tbl_damaged", f"{SOURCE}/damaged"),
            table("tbl_empty", f"{SOURCE}/empty"),
            table("tbl_text", f"{SOURCE}/text", "csv"),
            table("tbl_unlogged", f"{SOURCE}/unlogged"),
            table("tbl_mounted", "dbfs:/mounted"),
            table("tbl_locked", None, None, detail_error="may not describe"),
            table("stg_misnamed", f"{SOURCE}/misnamed"),
        ],
        "file_log": [
            {"table_location": f"{SOURCE}/empty", "entry_type": "meta"},
            *(
                {"table_location": f"{SOURCE}/{folder}", "file_path": file}
                for folder, file in ids_by_file
            ),
        ],
        "storage_listing": [
            {"object_path": f"{SOURCE}/{folder}/{file}"}
            for folder, file in ids_by_file
            if file != "lost"
        ],
        "lake_rows": [
            {
                "table_location": f"{SOURCE}/{folder}",
                "file_path": file,
                "record_id": record_id,
            }
            for (folder, file), record_ids in ids_by_file.items()
            for record_id in record_ids
        ],
    }
