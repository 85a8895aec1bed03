"""Edge-case tests for column expressions."""

import itertools
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from lakeferry.functions import failure_rules, locations, naming
from lakeferry.functions.fingerprints import fingerprint, row_digest
from lakeferry.functions.values import parse_count, utc_day
from lakeferry.operators.launches import parse_launch_parameters
from lakeferry.sources.literals import local_rows
from tests.support import create_df, settings, to_sorted_tuples

PHRASES = [rule.phrase for rule in failure_rules.REPAIR_RULES]


def assert_maps(spark, expression, expected: dict):
    """Assert that the expression maps each key of ``expected``, supplied as column ``text``, to its value."""
    input_df = local_rows(spark, [{"text": text} for text in expected], "text string")
    assert dict(input_df.select("text", expression).collect()) == expected


def test_target_location_uses_source_container_as_path_prefix(spark):
    expected = {
        "abfss://raw@one.example.net/db/t": "abfss://new@one.example.net/raw/db/t",
        "abfss://raw@one.example.net": "abfss://new@one.example.net/raw",
        "abfss://raw@one.example.net/a.net/b@c/$1": "abfss://new@one.example.net/raw/a.net/b@c/$1",
        "abfss://raw@one.example.network/t": None,
        "abfss://@one.example.net/t": None,
        " abfss://raw@one.example.net/t": None,
        "dbfs:/user/t": None,
        None: None,
    }
    assert_maps(spark, locations.target_location("text", "new"), expected)


def test_mapping_to_target_container_is_idempotent(spark):
    target_uri = "abfss://new@one.example.net/raw/t"
    expected = {
        "abfss://raw@one.example.net/t": target_uri,
        target_uri: target_uri,
        "dbfs:/t": None,
    }
    assert_maps(
        spark, locations.in_container_idempotent("new")("name", "text"), expected
    )


def test_parse_count_accepts_only_ascii_digits(spark):
    expected = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "", " 7", "7\n", "-7", "1e3", "٣", None]
    )
    assert_maps(spark, parse_count("text"), expected)


def test_repair_rules_match_by_priority_not_text_position(spark):
    expected = {
        f"{PHRASES[2]} caused by {PHRASES[0]}": 1,
        f"{PHRASES[3]}t": 4,
        PHRASES[3].rstrip(): 0,
        PHRASES[1].lower(): 0,
        None: 0,
    }
    assert_maps(spark, failure_rules.match_repair_rule("text"), expected)


def test_error_signature_masks_names_paths_and_numbers(spark):
    expected = {
        " lost\tworker 12 of db.tbl_a  at a/b \r\nat Step.run": "lost worker * of * at *",
        "\nx": "",
        None: "",
    }
    assert_maps(spark, failure_rules.error_signature("text"), expected)


def test_is_lake_format_ignores_case_and_surrounding_whitespace(spark):
    expected = {
        "delta": True,
        " DELTA\t": True,
        "delta2": False,
        "": False,
        None: False,
    }
    assert_maps(spark, naming.is_lake_format("text"), expected)


def test_naming_rule_applies_only_to_bronze_layer(spark):
    tables_df = create_df(
        spark,
        "catalog_tables",
        {"db_name": "a_BRONZE", "table_name": "TBL_kept"},
        {"db_name": "a_bronze", "table_name": "tblx"},
        {"db_name": "a_gold", "table_name": "kept"},
        {"db_name": "a_gold", "table_name": "tbl_temporary", "is_temporary": True},
    )
    assert to_sorted_tuples(tables_df.filter(naming.is_eligible()), "table_name") == [
        ("TBL_kept",),
        ("kept",),
    ]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        days = (
            spark.range(1)
            .select(*(utc_day(lit(timestamp)) for timestamp in timestamps))
            .first()
        )
    assert tuple(days) == (date(2025, 3, 1), date(1969, 12, 31))


@pytest.mark.parametrize(
    ("config", "expected"),
    [
        ('{"ScopeName": ,"sql_servername":}', (True, "", "")),
        (
            '{"ScopeName":"first","ScopeName":"last","SQL_SERVERNAME":"x"}',
            (True, "last", None),
        ),
        (
            '{"ScopeName":"first","ScopeName":null,"sql_servername":true}',
            (True, None, "true"),
        ),
        (
            '{"ScopeName": {"a": [1, "b"]}, "sql_servername": 7}',
            (True, '{"a":[1,"b"]}', "7"),
        ),
        ('{"ScopeName":"a: ,b"}', (False, None, None)),
        ('{"ScopeName":"x"} trailing', (False, None, None)),
        ('{"ScopeName":"x"},{}', (False, None, None)),
        ("{'ScopeName':'x'}", (False, None, None)),
        ('{"ScopeName":"cut', (False, None, None)),
        ("null", (False, None, None)),
    ],
)
def test_config_json_is_repaired_then_parsed_strictly(spark, config, expected):
    parameters_df = parse_launch_parameters(
        create_df(spark, "job_runs", {"config_params": config})
    )
    assert to_sorted_tuples(
        parameters_df, "config_ok", "scope_name", "server_name"
    ) == [expected]


def test_row_digest_avoids_collisions_on_null_empty_and_nested_values(spark):
    records = [
        {},
        {"a": "x"},
        {"b": "x"},
        {"a": "", "b": "x"},
        *(
            {"list": items}
            for size in range(4)
            for items in itertools.product([None, "", "0", "1", ","], repeat=size)
        ),
        *(
            {"numbers": items}
            for size in range(3)
            for items in itertools.product([None, 0], repeat=size)
        ),
        {"nested": {}},
        {"nested": {"c": "x"}},
        {"pairs": []},
        {"pairs": [("x", None)]},
    ]
    schema = """
        a string, b string, list array<string>, numbers array<int>, nested struct<c: string>, pairs map<string, int>"""
    df = local_rows(spark, records, schema)
    assert df.select(row_digest(df.schema)).distinct().count() == len(records)


def test_fingerprint_ignores_row_order_but_not_duplicates(spark):
    groups = ["ab", "ba", "aab", "abb", "abcc", "abdd"]
    records = [
        {"group": group, "letter": letter} for group in groups for letter in group
    ]
    df = local_rows(spark, records, "group string, letter string")
    fingerprints = dict(
        df.groupBy("group")
        .agg(fingerprint(row_digest([df.schema["letter"]])))
        .collect()
    )
    assert fingerprints["ab"] == fingerprints["ba"]
    assert len(set(fingerprints.values())) == len(groups) - 1
