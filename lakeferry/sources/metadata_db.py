"""Read the migration scope directly from the metadata database over JDBC."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeferry.functions.launch_config import (
    SETTING_KEYS,
    parse_config_entries,
    fill_missing_values,
    get_setting,
)
from lakeferry.functions.naming import EXCLUDED_GROUP_CODE
from lakeferry.workspace import materialize

# Table and column names follow the metadata database's schema.
SCOPE_QUERY = """
SELECT
    target.TypeOfData AS type_of_data,
    sector.SectorName AS sector_name,
    config.AdlsContainerName AS container_name,
    asset.BusinessGroupId AS business_group_id,
    business.Code AS group_code
FROM {schema}.DataAsset asset
JOIN {schema}.TargetMaster target ON target.Id = asset.TargetId
JOIN {schema}.BusinessGroup business ON business.Id = asset.BusinessGroupId
JOIN {schema}.SectorMaster sector ON sector.Id = asset.SectorId
JOIN {schema}.DataAssetConfig config ON config.DataAssetId = asset.Id
"""


@dataclass(frozen=True)
class MetadataConnection:
    """JDBC connection settings. The password is omitted from ``repr``, and Spark redacts it in plans and logs."""

    url: str = field(repr=False)
    schema: str
    user: str
    password: str = field(repr=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.schema):
            raise ValueError(f"Not a plain schema name: {self.schema!r}")

    @classmethod
    def from_config(
        cls, spark: SparkSession, config: str, get_secret: Callable[[str, str], str]
    ) -> MetadataConnection:
        """Build SQL Server connection settings from a run's config string, using the user name as the schema.

        ``get_secret`` fetches the password from the vault, given the secret scope and key.
        """
        entries = parse_config_entries(fill_missing_values(lit(config)))
        required = (
            "server_name",
            "audit_database",
            "user_name",
            "scope_name",
            "password_ref",
        )
        settings = (
            spark.range(1)
            .select(
                *(
                    get_setting(entries, SETTING_KEYS[name]).alias(name)
                    for name in required
                )
            )
            .first()
        )
        if missing_keys := [
            SETTING_KEYS[name] for name in required if not settings[name]
        ]:
            raise ValueError(
                f"The configuration is unreadable or gives no value for: {', '.join(missing_keys)}"
            )
        url = f"jdbc:sqlserver://{settings.server_name};databaseName={settings.audit_database}"
        return cls(
            url,
            settings.user_name,
            settings.user_name,
            get_secret(settings.scope_name, settings.password_ref),
        )

    def reader_options(self) -> dict[str, str]:
        query = SCOPE_QUERY.format(schema=self.schema)
        return {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "query": query,
        }


def read_scope(
    spark: SparkSession, connection: MetadataConnection, type_of_data: str
) -> DataFrame:
    """Push the five-table join down to the database and materialize the result so the query runs only once.

    String filters are applied afterwards in Spark, because the database may ignore case and trailing spaces.
    """
    scope_df = materialize(
        spark.read.format("jdbc").options(**connection.reader_options()).load()
    )
    is_in_scope = (col("type_of_data") == type_of_data) & ~col("group_code").eqNullSafe(
        EXCLUDED_GROUP_CODE
    )
    group_id = col("business_group_id").cast("bigint")
    return (
        scope_df.filter(is_in_scope)
        .select("type_of_data", "sector_name", "container_name", group_id)
        .distinct()
    )
