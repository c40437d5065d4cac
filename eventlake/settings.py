"""Loader settings: two key=value files merged into one effective configuration.

The settings table has one row per (setting, source) with source ``job`` or
``ssl``; a key present in both takes the ``ssl`` value, exactly as written (no
trimming). A configuration that would silently empty tables, such as a missing
route pattern or path suffix, is rejected up front with the offending key named.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED = (
    "topics",
    "basePath",
    "ClosedType",
    "ReviewType",
    "ReviewCaseType",
    "ClosedPath",
    "ReviewPath",
    "ReviewCasePath",
    "DefaultPath",
)

# Settings handed to the log client, and the client option each becomes.
CLIENT_OPTIONS = {
    "bootstrap.servers": "bootstrap.servers",
    "security.protocol": "security.protocol",
    "ssl.truststore.location": "ssl.truststore.location",
    "ssl.truststore.password": "ssl.truststore.password",
    "ssl.keystore.location": "ssl.keystore.location",
    "ssl.keystore.password": "ssl.keystore.password",
    "ssl_auth": "ssl.client.auth",
    "sasl_service_name": "sasl.kerberos.service.name",
    "group_id": "group.id",
    "session_timeout_ms": "session.timeout.ms",
}

ARCHIVE_SUFFIX = "/topicValue"

# Table name -> setting that holds its path suffix.
PATH_SETTINGS = {
    "closed": "ClosedPath",
    "review": "ReviewPath",
    "review_cases": "ReviewCasePath",
    "default": "DefaultPath",
}


class SettingsError(ValueError):
    """A required setting is missing or empty."""


def resolve_settings(settings: DataFrame) -> DataFrame:
    """Effective settings ``(setting, value, source)``: one row per key, ``ssl`` winning over ``job``."""
    ranked = F.struct((F.col("source") == "ssl").alias("ssl_wins"), "value", "source")
    return (
        settings.groupBy("setting")
        .agg(F.max(ranked).alias("w"))
        .select("setting", F.col("w.value").alias("value"), F.col("w.source").alias("source"))
    )


@dataclass(frozen=True)
class Settings:
    values: dict[str, str] = field(default_factory=dict)

    def get(self, key: str, default: str | None = None) -> str | None:
        return self.values.get(key, default)

    def __getitem__(self, key: str) -> str:
        return self.values[key]

    @classmethod
    def from_frame(cls, settings: DataFrame, validate: bool = True) -> Settings:
        """Resolve a settings table and bring the (small, fixed) result to the driver."""
        rows = resolve_settings(settings).collect()
        resolved = cls({r["setting"]: r["value"] for r in rows})
        if validate:
            resolved.validate()
        return resolved

    def validate(self) -> Settings:
        for key in REQUIRED:
            value = self.values.get(key)
            if value is None or value == "":
                raise SettingsError(f"setting {key!r} is missing or empty")
        return self

    @property
    def topics(self) -> list[str]:
        """Subscribed topics: the ``topics`` setting split on commas, items untrimmed."""
        return self["topics"].split(",")

    @property
    def base_path(self) -> str:
        return self["basePath"]

    @property
    def patterns(self) -> dict[str, str]:
        return {
            "closed": self["ClosedType"],
            "review": self["ReviewType"],
            "review_cases": self["ReviewCaseType"],
        }

    @property
    def exclude_tags(self) -> list[str]:
        return [t for t in (self.get("TagName"), self.get("ChargeTagName")) if t]

    @property
    def trigger_seconds(self) -> int:
        return int(self.get("BATCH_INVL", "60").strip())

    def suffix(self, table: str) -> str:
        return ARCHIVE_SUFFIX if table == "archive" else self[PATH_SETTINGS[table]]

    def table_path(self, topic: str, table: str, root: str | None = None) -> str:
        """``basePath + topic + suffix``, plain concatenation; optionally placed under ``root``."""
        path = self.base_path + topic + self.suffix(table)
        if root is None:
            return path
        return root.rstrip("/") + "/" + path.lstrip("/")

    def client_options(self) -> dict[str, str]:
        """Options for the stream source, each prefixed ``kafka.``; absent settings are left out."""
        return {
            "kafka." + option: self.values[key]
            for key, option in CLIENT_OPTIONS.items()
            if key in self.values
        }


TABLE_NAMES = ("archive", "closed", "review", "review_cases", "default")


def output_paths(spark: SparkSession, settings: Settings) -> DataFrame:
    """One row per (topic, table_name) with the folder the loader writes to."""
    rows = [
        (topic, table, settings.table_path(topic, table))
        for topic in settings.topics
        for table in TABLE_NAMES
    ]
    return spark.createDataFrame(rows, "topic string, table_name string, path string")


def source_options(spark: SparkSession, settings: Settings) -> DataFrame:
    rows = sorted(settings.client_options().items())
    return spark.createDataFrame(rows, "option string, value string")
