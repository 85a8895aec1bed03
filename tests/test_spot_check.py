"""Test that the spot check is exact on edge cases and does not shuffle payloads or full key digests."""

import hashlib
import itertools
import re

import pytest
from lakeferry.queries.reconcile import SAMPLE_SPOT_CHECK_SQL, sample_spot_check
from tests.support import (
    LARGE_LAKE_CONF,
    assert_matches_sql,
    get_executed_plan,
    settings,
    to_sorted_tuples,
    write_lake,
)


def write_spot_check_lake(spark, lake_dir, copies, keys_by_location, *extra_rows):
    outcomes = [
        {
            "attempt_id": i,
            "full_name": name,
            "source_location": source,
            "target_location": target,
        }
        for i, (name, (source, target)) in enumerate(copies.items())
    ]
    rows = [
        {"table_location": location, "record_id": key}
        for location, keys in keys_by_location.items()
        for key in keys
    ]
    return write_lake(
        spark, lake_dir, copy_outcomes=outcomes, lake_rows=[*rows, *extra_rows]
    ).folder


def find_hash_prefix_collision():
    """Return two keys whose SHA-256 digests share the first 32 bits, in ascending digest order."""
    seen = {}
    for key in itertools.count():
        digest = hashlib.sha256(str(key).encode()).digest()
        if digest[:4] in seen:
            return [key for _, key in sorted([seen[digest[:4]], (digest, key)])]
        seen[digest[:4]] = (digest, key)


def get_shuffled_columns(df, capsys) -> list[set[str]]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def faithful_copy(spark, tmp_path):
    return write_spot_check_lake(
        spark, tmp_path, {"db.t": ("src", "dst")}, {"src": range(50), "dst": range(50)}
    )


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_LAKE_CONF], ids=["broadcast", "shuffled"]
)
def test_edge_case_keys_and_shared_locations_match_reference_sql(
    spark, tmp_path, session_settings
):
    copies = {
        "db.damaged": ("long", "damaged"),
        "db.same_source": ("long", "absent"),
        "db.same_target": ("short", "damaged"),
        "db.onto_itself": ("short", "short"),
        "db.no_keys": ("keyless", "damaged"),
        "db.no_rows": ("absent", "damaged"),
        "db.no_source": (None, "damaged"),
    }
    keys_by_location = {
        "long": [*range(40), *range(20), None],
        "damaged": [*range(10, 300), 1, 2, 2, None],
        "short": [1, 2, 2, 3],
        "keyless": [None, None],
        None: [1],
    }
    modified_row = {"table_location": "damaged", "record_id": 3, "payload": ""}
    lake_dir = write_spot_check_lake(
        spark, tmp_path, copies, keys_by_location, modified_row
    )
    with settings(spark, session_settings):
        assert_matches_sql(
            sample_spot_check(spark, lake_dir), lake_dir, SAMPLE_SPOT_CHECK_SQL
        )


def test_full_digest_breaks_ties_on_hash_prefix_collision(spark, tmp_path):
    first_key, second_key = find_hash_prefix_collision()
    keys_by_location = {
        "a": [first_key, second_key] * 3,
        "b": [second_key, first_key] * 3,
    }
    lake_dir = write_spot_check_lake(
        spark, tmp_path, {"db.a": ("a", "b"), "db.b": ("b", "a")}, keys_by_location
    )
    result_df = sample_spot_check(spark, lake_dir, sample_size=1)
    assert to_sorted_tuples(result_df) == [
        ("db.a", first_key, 3, 3, True),
        ("db.b", first_key, 3, 3, True),
    ]


def test_payload_is_not_shuffled_when_lookup_exceeds_broadcast_limit(
    spark, faithful_copy, like_a_large_lake, capsys
):
    shuffles = get_shuffled_columns(sample_spot_check(spark, faithful_copy), capsys)
    assert shuffles and not any("payload" in columns for columns in shuffles)


def test_lookup_size_is_independent_of_sample_size(
    spark, faithful_copy, like_a_large_lake
):
    with settings(spark, {"spark.lakeferry.maxBroadcastBytes": "200"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            sample_spot_check(spark, faithful_copy, sample_size=50)
        )
