"""Generate a small synthetic lake full of edge cases that still conform to its schemas.

Values are drawn from short lists to force frequent collisions: shared and nested locations, names that normalize
to the same value, commits with out-of-order or multiple timestamps, copies that finish before they start, and
unknown statuses. The data is skewed: one location, one database and one table each hold about a third of their rows.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from lakeferry.functions.failure_rules import REPAIR_RULES

ROOT = "abfss://raw@one.example.net"
SOURCES = [
    *(
        f"{ROOT}{path}"
        for path in (
            "/db/tbl_a",
            "/db/tbl_a/in",
            "/db/tbl_a_v2",
            "/db/tbl_a/",
            "",
            "/a.net/b@c",
        )
    ),
    *(
        f"{ROOT}{path}"
        for path in (
            "/it's \\ $1 50%",
            "/größe/📦",
            "//twice",
            "/_hidden/t",
            "/line\nbreak",
        )
    ),
    *(
        "abfss://b-c@two.example.net/t",
        "abfss://raw@.net/t",
        "abfss://raw@one.example.com/t",
        "abfss://@one.net/t",
    ),
    *(
        "abfss://a@b@one.net/t",
        "ABFSS://raw@one.net/t",
        "dbfs:/mnt/t",
        "/local/t",
        "/",
        "",
    ),
]
TARGETS = [
    f"abfss://central-lake@one.example.net/raw{path}"
    for path in ("/db/tbl_a", "/db/tbl_a/in", "/x", "/o'k\\")
]
FILES = [
    "f1",
    "f2",
    "f3",
    "p=1/f",
    "p=1/g",
    "p=a%2Fb/q=2/f",
    "in/f1",
    "/f",
    "_tmp/f",
    "p=1/.f",
]
SECTORS = ["A-b", "a_b", "a", "Öst", "", None]
CONTAINERS = ["c", "b-c", "b_c", "C", "Big", "", "c_bronze", None]
DATABASES = [
    *(
        "fdn_a_b_c_bronze",
        "fdn_a_c_bronze_raw",
        "fdn_öst_c_bronze",
        "fdn_a_big_bronze",
        "fdn___bronze",
    ),
    *(
        "fdn_a_c_bronze_bronze_dqerror",
        "fdn_a_b_c_bronze_dev",
        "FDN_A_B_C_BRONZE",
        "fdn_bronze",
        "fdn_a_c_gold",
        "",
    ),
]
ERRORS = [
    *(
        f"Error 7: {rule.phrase}at /x/{number}"
        for number, rule in enumerate(REPAIR_RULES)
    ),
    f"{REPAIR_RULES[3].phrase}\n{REPAIR_RULES[0].phrase}",
    REPAIR_RULES[3].phrase.strip(),
    *(
        "  lost\tworker_3 \r\n\tat Step.run",
        "lost worker 12",
        "\nonly a trace",
        "",
        None,
    ),
]
CONFIGS = [
    '{"ScopeName": ,"sql_servername":"a: ,b","auditsql_database":7}',
    "{",
    "[]",
    "",
]
COUNTS = ["3", "3", "3", "003", "4", "0", "", "3\n", " 3", "-3", "٣", "9" * 19, None]
FIELDS = [
    {"field_name": name, "field_type": data_type}
    for name in ("a", "A", "b", "", None)
    for data_type in ("int", "text", None)
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = _make_catalog(rng)
    job_runs = _make_launches(rng)
    return {
        **_make_metadata(rng),
        "job_runs": job_runs,
        "catalog_databases": [
            {"db_name": name, "db_location": rng.choice([*SOURCES, None])}
            for name in [*DATABASES[:-2], "", "fdn_a_b_b_c_bronze_raw_dqerror"]
        ],
        "catalog_tables": tables,
        "copy_outcomes": rng.repeat_some(_make_outcomes(rng, tables, job_runs)),
        "file_log": rng.repeat_some(_make_file_log(rng)),
        "storage_listing": _make_listing(rng),
        "lake_rows": rng.repeat_some(_rows(rng)),
        "cutover_log": rng.repeat_some(_make_statements(rng, tables)),
        "released_paths": rng.repeat_some(
            [
                {"released_path": path}
                for path in (
                    *SOURCES[1:3],
                    f"{SOURCES[0]}/f",
                    f"{SOURCES[6]}/stray",
                    "dbfs:",
                )
            ]
        ),
    }


class _RandomDataGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def instant(self) -> datetime:
        """Return a timestamp on or a microsecond off a half-hour grid, on either side of the jobs' default cutoffs."""
        days = self.choice([-30, -7, 0, 0, 0, 7, 20])
        slot = self.randrange(-3, 4)
        offset = timedelta(
            days=days, minutes=30 * slot, microseconds=self.choice([0, 0, 0, 1, -1])
        )
        return datetime(2025, 4, 1, tzinfo=UTC) + offset

    def repeat_some(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def _make_metadata(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def pick_foreign_key(num_ids: int) -> int | None:
        return rng.choice([*range(num_ids), *range(num_ids), 99, None])

    data_types = [
        "Non-Enterprise",
        "Non-Enterprise",
        "Non-Enterprise",
        "Enterprise",
        "non-enterprise",
        None,
    ]
    return {
        "sector_master": [
            {"sector_id": n, "sector_name": name} for n, name in enumerate(SECTORS)
        ],
        "business_group": [
            {"business_group_id": n, "group_code": code}
            for n, code in enumerate(["DF", "df", "X", None])
        ],
        "target_master": [
            {"target_id": n, "type_of_data": data_type}
            for n, data_type in enumerate(data_types)
        ],
        "data_asset": [
            {
                "asset_id": n,
                "sector_id": pick_foreign_key(len(SECTORS)),
                "business_group_id": pick_foreign_key(4),
                "target_id": pick_foreign_key(len(data_types)),
            }
            for n in range(150)
        ],
        "data_asset_config": [
            {"asset_id": rng.randrange(160), "container_name": rng.skewed(CONTAINERS)}
            for _ in range(220)
        ],
    }


def _make_catalog(rng: _RandomDataGenerator) -> list[dict]:
    names = [
        (
            rng.skewed(DATABASES),
            f"{rng.skewed(['tbl_', 'tbl_', 'TBL_', 'tblx', 'vw_'])}{n}",
        )
        for n in range(90)
    ]
    upstream_names = [
        *(f"{database}.{table}" for database, table in names),
        "gone.tbl_0",
        None,
    ]
    return [
        {
            "full_name": f"{database}.{table}",
            "db_name": database,
            "table_name": table,
            "is_temporary": rng.random() < 0.1,
            "table_format": rng.skewed(
                ["delta", "delta", " Delta ", "DELTA\t", "parquet", "", None]
            ),
            "table_location": rng.skewed([*SOURCES, f"{ROOT}/unlogged", None]),
            "partition_columns": rng.choice([["p"], ["p", "q"], [], None]),
            "reads_from": rng.choice(
                [
                    None,
                    [],
                    *(rng.choices(upstream_names, k=count) for count in (1, 1, 3)),
                ]
            ),
            "detail_error": rng.choice([None, "may not describe"]),
        }
        for database, table in names
    ]


def _make_launches(rng: _RandomDataGenerator) -> list[dict]:
    run_times = sorted({rng.instant() for _ in range(14)})
    job_runs = [
        {
            "run_time": run_time,
            "run_date": rng.choice(["2025-04-14", "2025-04-21", "2025-04-21", ""]),
            "schema_name": rng.skewed(["coreprod", "frmwrkfdn", "FRMWRKFDN"]),
            "tables_to_clone": rng.choice(["all", "uncloned", "UnCloned", "uncloned "]),
            "target_container": rng.choice(["central-lake", "$1", ""]),
            "type_of_data": rng.skewed(
                ["Non-Enterprise", "Non-Enterprise", "Enterprise", ""]
            ),
            "config_params": rng.choice(CONFIGS),
            "environment": rng.choice(["pré-Prod_1", "", None]),
        }
        for run_time in run_times
    ]
    job_runs[-2] |= {
        "schema_name": "coreprod",
        "tables_to_clone": "all",
        "type_of_data": "Non-Enterprise",
    }
    job_runs[-1] |= {"tables_to_clone": "uncloned", "run_date": "2025-04-21"}
    return job_runs


def _make_outcomes(
    rng: _RandomDataGenerator, tables: list[dict], job_runs: list[dict]
) -> list[dict]:
    attempted_tables = [
        *tables[:60],
        {"full_name": "gone.tbl_0", "db_name": DATABASES[0]},
    ]
    unknown_run = {
        "run_time": datetime(2025, 3, 15, tzinfo=UTC),
        "run_date": "unlisted",
    }
    outcomes = []
    for attempt_id in rng.sample(range(-100_000, 300_000), 400):
        table = rng.skewed(attempted_tables)
        job_run = rng.choice([*job_runs, unknown_run])
        outcomes.append(
            {
                "attempt_id": attempt_id,
                "run_time": job_run["run_time"],
                "run_date": job_run["run_date"] if rng.random() < 0.9 else "other",
                "db_name": (
                    table["db_name"] if rng.random() < 0.9 else table["db_name"].upper()
                ),
                "db_location": rng.choice(SOURCES),
                "full_name": table["full_name"],
                "source_location": (
                    table.get("table_location") or ""
                    if rng.random() < 0.7
                    else rng.choice(SOURCES)
                ),
                "target_location": rng.skewed([*TARGETS, SOURCES[0], ""]),
                "source_count": rng.skewed(COUNTS),
                "target_count": rng.skewed(COUNTS),
                "status": rng.choice(["cloned"] * 5 + ["uncloned"] * 4 + ["Cloned"]),
                "error_reason": rng.choice(ERRORS),
                "started_at": rng.instant(),
                "finished_at": rng.instant() if rng.random() < 0.9 else None,
                "files_copied": rng.choice([0, 2, None]),
            }
        )
    return outcomes


def _make_file_log(rng: _RandomDataGenerator) -> list[dict]:
    paths = [*FILES, None, None, None]
    keys = [
        (rng.skewed(SOURCES), rng.randrange(8) * 1500, rng.choice(paths))
        for _ in range(450)
    ]
    return [
        {
            "table_location": location,
            "commit_version": version,
            "committed_at": rng.instant(),
            "entry_type": rng.choice(
                ["add"] * 5 + ["remove"] * 4 + ["meta"]
                if path
                else ["meta"] * 9 + ["add"]
            ),
            "file_path": path,
            "size_bytes": rng.choice([5, 5, 7, 0, -2, 5_000_000_000, None]),
            "num_records": rng.choice([0, 1, 3, None]),
            "mapping_mode": rng.choice(["none", "name", None]),
            "schema_fields": rng.choice(
                [None, [], rng.choices(FIELDS, k=3), rng.choices(FIELDS, k=5)]
            ),
        }
        for location, version, path in dict.fromkeys(keys)
    ]


def _make_statements(rng: _RandomDataGenerator, tables: list[dict]) -> list[dict]:
    objects = [("table", table["full_name"]) for table in tables] + [
        ("database", name) for name in DATABASES
    ]
    return [
        dict(zip(("kind", "object_name"), rng.skewed(objects)))
        | {
            "statement_id": statement_id,
            "new_location": rng.choice([*SOURCES[:3], *TARGETS, None]),
            "applied": rng.random() < 0.8,
            "executed_at": rng.instant(),
        }
        for statement_id in range(60)
    ]


def _make_listing(rng: _RandomDataGenerator) -> list[dict]:
    paths = [
        f"{folder}/{path}"
        for folder in SOURCES + TARGETS
        for path in [*FILES, "stray"]
        if rng.random() < 0.8
    ]
    paths += [
        "no-folder",
        "x://bare",
        "a/b://c/d",
        "s://a://b/c",
        f"{SOURCES[0]}/",
        "abfss://",
    ]
    return [
        {
            "object_path": path,
            "size_bytes": rng.choice([5, 5, 7, 0]),
            "modified_at": rng.instant(),
        }
        for path in dict.fromkeys(paths)
    ]


def _rows(rng: _RandomDataGenerator) -> list[dict]:
    def make_row_values() -> dict:
        return {
            "record_id": rng.choice([*range(-2, 40), None, None]),
            "change_type": rng.choice(["insert", "update", "delete", "Delete", None]),
            "event_time": rng.choice([rng.instant(), None]),
            "ingested_at": rng.instant().replace(
                hour=0, minute=0, second=0, microsecond=0
            ),
            "load_date": date(2025, rng.randint(1, 4), rng.choice([1, 14, 15, 18, 20])),
            "site_code": rng.skewed(
                ["007", "7", "nw", "NW", "1e3", "a/b=c", "50%", "%41", " ", "", None]
            ),
            "amount": rng.choice(
                [
                    Decimal("1.0001"),
                    Decimal("-2.5"),
                    Decimal("99999999999999.9999"),
                    None,
                ]
            ),
            "tags": rng.choice(
                [None, [], [None], ["a", None], [None, "a"], ["a", "b"], ["ab"], [""]]
            ),
            "origin": rng.choice([None, {}, {"feed": ""}, {"feed": "f", "line_no": 1}]),
            "raw_key": rng.choice([None, b"", b"\x00", b"\xff", b"\xfe"]),
            "payload": rng.choice(
                [None, "", "é", "e\u0301", "x" * 40 + "1", "x" * 40 + "2"]
            ),
        }

    rows = [
        {"table_location": rng.skewed(SOURCES[:12]), "file_path": rng.choice(FILES)}
        | make_row_values()
        for _ in range(200)
    ]
    for row in [row for row in rows if row["table_location"] in SOURCES[:2]]:
        target_row = row | {
            "table_location": TARGETS[SOURCES.index(row["table_location"])],
            "file_path": "copied",
        }
        if rng.random() < 0.2:
            target_row |= dict([rng.choice(list(make_row_values().items()))])
        rows += [target_row] * rng.choice([1] * 18 + [0, 2])
    return rows
