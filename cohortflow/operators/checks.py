"""Data checks that stand in for the constraints of a database.

Each check returns a DataFrame of findings; correct data gives no findings
(or all-zero counts).  They run as ordinary distributed aggregations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.decimals import VALUE_LIMIT, WIDE
from ..functions.sizing import MAP_ROW_LIMIT, PATIENT_ROW_LIMIT, broadcast_if_small
from ..schemas import OUTPUT_KEYS, TEXT_WIDTH
from ..sources.site import OBFUSCATION_COLUMNS

TEXT_COLUMNS = ("siteid", "sex", "age_group", "race", "concept_type", "concept_code")


def _key_text(keys: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


DAYS_TOGETHER = 16
"""Days of a patient's course that are counted in one group."""


def _dense_counts(df: DataFrame, keys: list[str], day: str) -> DataFrame:
    """How often each key occurs, a run of days per row: the columns ``_n0``, ``_n1``, ...
    count the days from ``_run * DAYS_TOGETHER`` on.  A missing day counts in ``_n0``."""
    place = F.coalesce(F.pmod(day, F.lit(DAYS_TOGETHER)), F.lit(0))
    run = F.floor(F.col(day) / DAYS_TOGETHER).alias("_run")
    counts = [F.count_if(place == i).alias(f"_n{i}") for i in range(DAYS_TOGETHER)]
    return df.groupBy(*[k for k in keys if k != day], run).agg(*counts)


def _repeated(df: DataFrame, keys: list[str], dense_day: str | None) -> DataFrame:
    """The keys of two or more rows, with their ``occurrences``.

    Where nearly every day has a row, a group per day would take much more memory than the
    rows themselves, so ``dense_day`` names a column of days to count in runs.
    """
    if dense_day is None:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    names = [f"_n{i}" for i in range(DAYS_TOGETHER)]
    days = [
        F.struct((F.col("_run") * DAYS_TOGETHER + i).alias(dense_day), F.col(n).alias("occurrences"))
        for i, n in enumerate(names)
    ]
    found = _dense_counts(df, keys, dense_day).where(F.greatest(*names) > 1)
    return found.select(*[k for k in keys if k != dense_day], F.inline(F.array(*days))).where(F.col("occurrences") > 1)


def check_primary_key(tables: Mapping[str, DataFrame], keys: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Key values found in two or more rows, per table."""
    keys = {**OUTPUT_KEYS, "covid_cohort": ["patient_num"], **(keys or {})}
    parts = []
    for name, df in tables.items():
        k = keys[name]
        day = "days_since_admission" if name == "clinical_course" and "days_since_admission" in k else None
        parts.append(
            _repeated(df, k, day).select(F.lit(name).alias("checked_table"), _key_text(k).alias("key_text"), "occurrences")
        )
    return _union(parts)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table, zeros included."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(
            counts.select(
                F.lit(name).alias("checked_table"),
                F.expr(f"stack({len(df.columns)}, {stack}) as (column_name, null_count)"),
            ).select("checked_table", "column_name", F.col("null_count").cast("bigint"))
        )
    return _union(parts)


def _out_of_bounds(df: DataFrame, width: int) -> dict:
    """For each bounded column of ``df``: whether a row's value is too wide."""
    bad = {}
    for field in df.schema.fields:
        if field.name in TEXT_COLUMNS and isinstance(field.dataType, T.StringType):
            bad[field.name] = F.char_length(field.name) > width
        elif field.name == "value":
            bad[field.name] = F.abs(F.col("value").cast(WIDE)) >= F.lit(VALUE_LIMIT)
    return bad


class WriteChecks:
    """Counts rows, NULLs and too wide values of a table while it is written.

    ``watch`` the frame that is to be written, write it, then read the counts: the
    written table need not be read again.
    """

    def __init__(self, table: str, width: int = TEXT_WIDTH):
        self.table, self.width = table, width
        self._seen = Observation(f"written-{table}")

    def watch(self, df: DataFrame) -> DataFrame:
        wide = [F.count_if(bad) for bad in _out_of_bounds(df, self.width).values()]
        return df.observe(
            self._seen,
            F.count(F.lit(1)).alias("rows"),
            sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)).alias("nulls"),
            sum(wide, F.lit(0)).alias("too_wide"),
        )

    @property
    def counts(self) -> dict:
        """rows, nulls and too_wide; waits until the table is written."""
        return self._seen.get


def check_type_bounds(tables: Mapping[str, DataFrame], width: int = TEXT_WIDTH) -> DataFrame:
    """Text over ``width`` code points, and values outside ``numeric(18,5)``.

    Each table is read once: every row yields one (column, value) pair per
    offending column, and identical findings are listed once."""
    parts = []
    for name, df in tables.items():
        findings = [
            F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value")))
            for c, bad in _out_of_bounds(df, width).items()
        ]
        if not findings:
            continue
        parts.append(
            df.select("patient_num", F.explode(F.array(*findings)).alias("_f"))
            .where(F.col("_f").isNotNull())
            .select(
                F.lit(name).alias("checked_table"),
                F.col("_f.column_name").alias("column_name"),
                "patient_num",
                F.col("_f.bad_value").alias("bad_value"),
            )
        )
    out = _union(parts)
    return out.distinct() if out is not None else out


def check_config(config: DataFrame) -> DataFrame:
    """Row count, rows with a nonzero or NULL obfuscation value, and ``ok``."""
    nonzero = F.lit(False)
    for c in OBFUSCATION_COLUMNS:
        nonzero = nonzero | F.coalesce(F.col(c) != 0, F.lit(True))
    agg = config.agg(
        F.count(F.lit(1)).alias("config_rows"), F.count_if(nonzero).alias("nonzero_obfuscation")
    )
    ok = (F.col("config_rows") == 1) & (F.col("nonzero_obfuscation") == 0)
    return agg.select(
        F.col("config_rows").cast("bigint"),
        F.col("nonzero_obfuscation").cast("bigint"),
        ok.cast("int").alias("ok"),
    )


def check_mapping(mapping: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients to map that have no study number or two, and study numbers
    given to two patients."""
    pairs = mapping.select("patient_num", "study_num").distinct()
    todo = patients.select("patient_num").distinct()
    unmapped = todo.join(pairs.select("patient_num"), "patient_num", "left_anti").select(
        F.lit("unmapped").alias("kind"), F.col("patient_num").alias("id"), F.lit(0).cast("bigint").alias("n")
    )
    two = (
        pairs.groupBy("patient_num")
        .agg(F.count("study_num").alias("n"))
        .where("n >= 2")
        .select(F.lit("two_study_nums").alias("kind"), F.col("patient_num").alias("id"), "n")
    )
    shared = (
        pairs.groupBy("study_num")
        .agg(F.count("patient_num").alias("n"))
        .where("n >= 2")
        .select(F.lit("shared_study_num").alias("kind"), F.col("study_num").alias("id"), "n")
    )
    return unmapped.unionByName(two).unionByName(shared)


def input_quality_report(
    facts: DataFrame,
    cohort: DataFrame,
    admissions: DataFrame,
    lab_map: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Counts of known input defects, one row per rule (zeros included).

    The fact rules come from one pass over the facts, joined to the
    (broadcast) cohort keys and lab codes.
    """
    as_of_lit = F.lit(as_of)
    c = cohort
    cohort_counts = c.agg(
        F.count_if(F.col("death_date") > as_of_lit).alias("death_after_as_of"),
        F.count_if(F.col("death_date") < F.col("admission_date")).alias("death_before_index"),
        F.count_if((F.col("severe") == 1) & F.col("severe_date").isNull()).alias("severe_without_date"),
    )
    index = broadcast_if_small(
        c.select("patient_num", F.col("admission_date").alias("_index")).distinct(), PATIENT_ROW_LIMIT, bound=c
    )
    stays = admissions.join(index, "patient_num", "left")
    stay_counts = stays.agg(
        F.count_if(F.col("discharge_date") < F.col("admission_date")).alias("stay_reversed"),
        F.count_if(F.col("discharge_date").isNull()).alias("stay_null_discharge"),
        F.count_if(F.col("admission_date") < F.col("_index")).alias("stay_before_index"),
    )
    no_stay = c.join(admissions.select("patient_num").distinct(), "patient_num", "left_anti").agg(
        F.count(F.lit(1)).alias("cohort_no_stay")
    )
    lab_codes = broadcast_if_small(
        lab_map.groupBy(F.col("local_lab_code").alias("_lab")).agg(
            F.max(F.col("scale_factor").isNull().cast("int")).alias("_null_factor")
        ),
        MAP_ROW_LIMIT,
    )
    in_cohort = broadcast_if_small(
        c.select("patient_num").distinct().withColumn("_in_cohort", F.lit(1)), PATIENT_ROW_LIMIT, bound=c
    )
    f = (
        facts.select("patient_num", "concept_cd", "start_date", "nval_num")
        .join(in_cohort, "patient_num", "left")
        .join(lab_codes, F.col("concept_cd") == F.col("_lab"), "left")
    )
    is_lab = F.col("_lab").isNotNull()
    fact_counts = f.agg(
        F.count_if(F.col("_in_cohort").isNull()).alias("fact_not_in_cohort"),
        F.count_if(F.to_date("start_date") > as_of_lit).alias("fact_after_as_of"),
        F.count_if(is_lab & (F.col("nval_num") < 0)).alias("lab_negative"),
        F.count_if(is_lab & F.col("nval_num").isNull()).alias("lab_null_value"),
        F.count_if(is_lab & (F.col("_null_factor") == 1)).alias("lab_null_factor"),
        F.count_if(F.char_length("concept_cd") > TEXT_WIDTH).alias("code_over_50"),
    )
    # each source is aggregated once and unpivoted into one row per rule
    parts = [
        _rules(stay_counts, ["stay_reversed", "stay_null_discharge", "stay_before_index"]),
        _rules(no_stay, ["cohort_no_stay"]),
        _rules(cohort_counts, ["death_after_as_of", "death_before_index", "severe_without_date"]),
        _rules(
            fact_counts,
            ["fact_not_in_cohort", "fact_after_as_of", "lab_negative", "lab_null_value",
             "lab_null_factor", "code_over_50"],
        ),
    ]
    return _union(parts)


def _rules(counts: DataFrame, rules: list[str]) -> DataFrame:
    """One (rule, violations) row per column of a one-row count frame."""
    pairs = ", ".join(f"'{r}', cast(`{r}` as bigint)" for r in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {pairs}) as (rule, violations)"))


def summary_of_counts(spark: SparkSession, findings: Mapping[str, int]) -> DataFrame:
    """One row per check, as :func:`quality_summary` gives, from counted findings."""
    rows = [(name, n, int(n == 0)) for name, n in findings.items()]
    return spark.createDataFrame(rows, "check_name string, findings bigint, passed int")


def quality_summary(
    primary_key: DataFrame,
    not_null: DataFrame,
    type_bounds: DataFrame,
    config: DataFrame,
    mapping: DataFrame,
) -> DataFrame:
    """One row per check: its number of findings and whether it passed."""
    parts = [
        primary_key.agg(F.count(F.lit(1)).alias("findings")).select(F.lit("check_primary_key").alias("check_name"), "findings"),
        not_null.agg(F.coalesce(F.sum("null_count"), F.lit(0)).alias("findings")).select(F.lit("check_not_null").alias("check_name"), "findings"),
        type_bounds.agg(F.count(F.lit(1)).alias("findings")).select(F.lit("check_type_bounds").alias("check_name"), "findings"),
        config.select(F.lit("check_config").alias("check_name"), (1 - F.col("ok")).alias("findings")),
        mapping.agg(F.count(F.lit(1)).alias("findings")).select(F.lit("check_mapping").alias("check_name"), "findings"),
    ]
    out = _union([p.select("check_name", F.col("findings").cast("bigint").alias("findings")) for p in parts])
    return out.withColumn("passed", (F.col("findings") == 0).cast("int"))


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
