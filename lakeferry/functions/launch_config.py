"""Parse launch configuration: flat JSON in which schedulers leave unset values blank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    sha2,
    try_element_at,
    when,
)

from lakeferry.functions.values import ColumnOrName

# Maps setting names to config keys. The last four are references to vault entries, not secret values.
SETTING_KEYS = {
    "server_name": "sql_servername",
    "user_name": "sql_server_username",
    "audit_database": "auditsql_database",
    "scope_name": "ScopeName",
    "client_ref": "kv_de_spn_client_id",
    "tenant_ref": "kv_de_spn_tenant_id",
    "secret_ref": "kv_de_spn_secret",
    "password_ref": "kv_sql_server_password",
}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def fill_missing_values(config: ColumnOrName) -> Column:
    """Convert ``{"a": ,"b":}`` to ``{"a":"","b":""}``. The regex also matches inside string literals."""
    return regexp_replace(config, r"(?U):\s*([,}])", ':""$1')


def parse_config_entries(config: ColumnOrName) -> Column:
    """Parse ``config`` into ordered (key, value) entries, or return null if it is not exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the config is wrapped in an
    array followed by a sentinel object, which parses as the second element only if nothing comes in between.
    The sentinel is the config's own hash, so the config cannot contain it.
    """
    sentinel = sha2(config, 256)
    wrapped_json = format_string('[%s,{"end":"%s"}]', config, sentinel)
    objects = from_json(wrapped_json, "array<map<string, string>>", STRICT_JSON)
    is_single_object = try_element_at(get(objects, 1), lit("end")) == sentinel
    return when(is_single_object, map_entries(get(objects, 0)))


def get_setting(entries: ColumnOrName, key: str) -> Column:
    """Look up ``key`` in the output of ``parse_config_entries``, using the last value for a duplicate key."""
    return try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )["value"]


def strip_non_letters(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^A-Za-z]", "")
