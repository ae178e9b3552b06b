"""The site's settings row and its code, medication and lab maps."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..settings import SiteSettings
from .tables import read_table, typed

OBFUSCATION_COLUMNS = (
    "obfuscation_blur",
    "obfuscation_small_count_mask",
    "obfuscation_small_count_delete",
    "obfuscation_demographics",
)
PREFIX_COLUMNS = (
    "code_prefix_icd9cm",
    "code_prefix_icd10cm",
    "code_prefix_icd9proc",
    "code_prefix_icd10pcs",
)


class ConfigError(ValueError):
    """The site configuration cannot be used for an extract."""


def settings_frame(config: DataFrame) -> DataFrame:
    """The configuration rows as the settings the extract uses.

    Prefixes that are NULL become empty strings (code system off); ``ok`` is 1
    when all obfuscation values are 0.
    """
    ok = F.lit(True)
    for c in OBFUSCATION_COLUMNS:
        ok = ok & F.coalesce(F.col(c) == 0, F.lit(False))
    return config.select(
        "siteid",
        "include_race",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in PREFIX_COLUMNS],
        ok.cast("int").alias("ok"),
    )


def site_settings(config: DataFrame, require_ok: bool = True) -> SiteSettings:
    """Read the single configuration row into :class:`SiteSettings`.

    Fails unless there is exactly one row; with ``require_ok`` also unless
    every obfuscation value is 0, since the extract applies no obfuscation.
    """
    rows = config.limit(2).collect()
    if len(rows) != 1:
        raise ConfigError(f"site_config must have exactly one row, found {len(rows)}+")
    row = rows[0].asDict()
    values = {k: row.get(k) for k in SiteSettings.__dataclass_fields__ if k in row}
    for c in PREFIX_COLUMNS:
        values[c] = values.get(c) or ""
    values["include_race"] = int(values.get("include_race") or 0)
    settings = SiteSettings(**values)
    if require_ok and not settings.obfuscation_ok:
        raise ConfigError("obfuscation values must all be 0")
    return settings


@dataclass(frozen=True)
class SiteMaps:
    """The site's lookup tables as delivered (operators tolerate repeated rows)."""

    code_map: DataFrame
    med_map: DataFrame
    lab_map: DataFrame


class StoredMaps:
    """The maps of one folder or database, each read when first used."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    code_map = property(lambda self: self._get("code_map"))
    med_map = property(lambda self: self._get("med_map"))
    lab_map = property(lambda self: self._get("lab_map"))


def read_site_maps(spark: SparkSession, root: str) -> StoredMaps:
    """The three maps exactly as delivered (text kept as is; ``NA`` is text)."""
    return StoredMaps(lambda name: read_table(spark, root, name))


def read_catalog_maps(spark: SparkSession, database: str) -> StoredMaps:
    """The three maps from the tables of a database."""
    return StoredMaps(lambda name: typed(spark.table(f"{database}.{name}"), schemas.MAP_TABLES[name]))


def read_config(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_config", schemas.SITE_CONFIG)


def read_catalog_config(spark: SparkSession, database: str) -> DataFrame:
    return typed(spark.table(f"{database}.site_config"), schemas.SITE_CONFIG)
