"""Reading the clinical inputs into their declared columns and types."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Project ``df`` onto ``schema``'s columns, cast to its types.

    Only the declared columns are read, so the Parquet scan prunes the rest;
    with ``keep_extra`` the other columns follow unchanged.  Patient ids that are
    text (such as ``A10``) stay text.
    """
    present = set(df.columns)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    declared = {f.name for f in schema.fields}
    cols = []
    for field in schema.fields:
        if field.name == "patient_num" and field.name in text:
            cols.append(F.col(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_extra:
        cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, typed by ``schema``."""
    schema = schema or {**schemas.INPUT_TABLES, **schemas.MAP_TABLES}[name]
    return typed(spark.read.parquet(table_path(root, name)), schema, keep_extra)


@dataclass(frozen=True)
class Inputs:
    """The clinical inputs of one extract, each as a typed DataFrame."""

    facts: DataFrame
    cohort: DataFrame
    admissions: DataFrame
    demographics: DataFrame
    date_list: DataFrame
    crosswalk: DataFrame | None = None


DEFAULT_LOCATIONS = {
    "facts": "observation_fact",
    "cohort": "covid_cohort",
    "admissions": "covid_admissions",
    "demographics": "covid_demographics",
    "date_list": "date_list",
    "crosswalk": "patient_crosswalk",
}


class StoredInputs:
    """The inputs of one folder or database, each read (typed) when first used,
    so a job opens only the tables it needs.  ``read`` opens a stored table;
    ``names`` gives the stored name where it differs from the usual one."""

    def __init__(self, read: Callable[[str], DataFrame], names: Mapping[str, str] | None, drop_incomplete: bool):
        self._read, self._names, self._drop = read, names or {}, drop_incomplete
        self._frames: dict[str, DataFrame] = {}

    def _get(self, key: str) -> DataFrame:
        if key not in self._frames:
            table = DEFAULT_LOCATIONS[key]
            df = typed(self._read(self._names.get(key, table)), schemas.INPUT_TABLES[table])
            required = schemas.REQUIRED_INPUT_COLUMNS[table]
            if self._drop and required:
                df = df.where(complete(required))
            self._frames[key] = df
        return self._frames[key]

    facts = property(lambda self: self._get("facts"))
    cohort = property(lambda self: self._get("cohort"))
    admissions = property(lambda self: self._get("admissions"))
    demographics = property(lambda self: self._get("demographics"))
    date_list = property(lambda self: self._get("date_list"))
    crosswalk = property(lambda self: self._get("crosswalk"))


def read_inputs(
    spark: SparkSession,
    root: str,
    names: Mapping[str, str] | None = None,
    drop_incomplete: bool = True,
) -> StoredInputs:
    """The inputs under ``root`` with their declared schemas (read on first use).

    With ``drop_incomplete`` rows missing a column the extract needs (for
    example a fact without a patient or a time) are left out; see
    :func:`cohortflow.sources.inputs_load.load_inputs` for the run that keeps
    them apart in a quarantine table.
    """
    return StoredInputs(lambda name: spark.read.parquet(table_path(root, name)), names, drop_incomplete)


def read_catalog_inputs(
    spark: SparkSession,
    database: str,
    names: Mapping[str, str] | None = None,
    drop_incomplete: bool = True,
) -> StoredInputs:
    """The same inputs from the tables of a database in the session's catalog."""
    return StoredInputs(lambda name: spark.table(f"{database}.{name}"), names, drop_incomplete)


def complete(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
