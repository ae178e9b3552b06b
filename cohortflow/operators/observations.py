"""Diagnoses, medication classes, daily lab means and procedures of cohort
patients, timed in days from the index date.

All branches come from ONE scan of the fact table.  Facts are looked up in
one broadcast table built from the medication and lab maps (one row per local
code with the observations it feeds), filtered to those that match a map or
an enabled prefix, joined once to the cohort, and exploded into candidate
observations, each kept only inside its own window.  One aggregation on the
output key finishes all branches: the daily lab mean is an exact sum and
count, and the other branches, whose value is the constant -999, are
de-duplicated by the same aggregation.  Partial aggregation happens before the shuffle, so the large
share of facts of a single patient is reduced map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.codes import after_prefix, java_regex_literal, prefix_enabled, starts_with
from ..functions.dates import day_offset, timestamp_ntz_literal
from ..functions.decimals import VALUE_LIMIT, WIDE, rounded_mean, scaled_constant, scaled_product
from ..functions.sizing import MAP_ROW_LIMIT, PATIENT_ROW_LIMIT, broadcast_if_small, fits
from ..schemas import MISSING_VALUE
from ..settings import SiteSettings

DIAG_ICD9 = "DIAG-ICD9"
DIAG_ICD10 = "DIAG-ICD10"
MED_CLASS = "MED-CLASS"
LAB_LOINC = "LAB-LOINC"
PROC_ICD9 = "PROC-ICD9"
PROC_ICD10 = "PROC-ICD10"

ALL_BRANCHES = (DIAG_ICD9, DIAG_ICD10, MED_CLASS, LAB_LOINC, PROC_ICD9, PROC_ICD10)

KEY = ["patient_num", "concept_type", "concept_code", "days_since_admission"]
OUTPUT_COLUMNS = ["patient_num", "days_since_admission", "concept_type", "concept_code", "value"]

_CANDIDATE = "struct<concept_type:string,concept_code:string,v11:decimal(38,0),n:bigint>"


@dataclass(frozen=True)
class ObservationSpec:
    """Which branches to build and how.

    ``procedures``: ``'exact'`` (listed codes, anchored) or ``'regex'``
    (unanchored patterns).  Lookbacks are days before the index date.
    """

    branches: tuple = ALL_BRANCHES
    procedures: str = "exact"
    diagnosis_lookback: int = S.DIAGNOSIS_LOOKBACK_DAYS
    medication_lookback: int = S.MEDICATION_LOOKBACK_DAYS
    lab_lookback: int = S.LAB_LOOKBACK_DAYS
    procedure_lookback: int = S.PROCEDURE_LOOKBACK_DAYS
    code_length: int = S.DIAGNOSIS_CODE_LENGTH
    value_type: str = "decimal(18,5)"


def index_window(facts: DataFrame, cohort: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Facts of cohort patients from midnight of (index date - lookback) on,
    with their day offset.  Repeats are kept; there is no upper bound."""
    index = broadcast_if_small(
        cohort.select("patient_num", F.col("admission_date").alias("_index")), PATIENT_ROW_LIMIT, bound=cohort
    )
    joined = (
        facts.select("patient_num", "concept_cd", "start_date", "nval_num")
        .where(earliest_start(cohort, lookback_days))
        .join(index, "patient_num")
    )
    offset = day_offset(F.col("start_date"), F.col("_index"))
    return (
        joined.withColumn("days_since_admission", offset.cast("int"))
        .where(F.col("days_since_admission") >= -lookback_days)
        .drop("_index")
    )


def _empty(type_ddl: str) -> Column:
    return F.array().cast(f"array<{type_ddl}>")


def procedure_conditions(code: Column, settings: SiteSettings, procedures: str) -> dict:
    """Match conditions of the two procedure branches."""
    conds = {}
    p9, p10 = settings.code_prefix_icd9proc, settings.code_prefix_icd10pcs
    if prefix_enabled(p9):
        if procedures == "exact":
            conds[PROC_ICD9] = code.isin([p9 + c for c in S.ICD9_PROCEDURE_CODES])
        else:
            conds[PROC_ICD9] = starts_with(code, p9) & (
                code.isin([p9 + c for c in S.ICD9_PROCEDURE_EXACT])
                | code.rlike(java_regex_literal(p9) + S.ICD9_PROCEDURE_PATTERN)
            )
    if prefix_enabled(p10):
        if procedures == "exact":
            stems = F.lit(False)
            for stem in S.ICD10_PROCEDURE_STEMS:
                stems = stems | starts_with(code, p10 + stem)
            conds[PROC_ICD10] = code.isin([p10 + c for c in S.ICD10_PROCEDURE_CODES]) | stems
        else:
            conds[PROC_ICD10] = starts_with(code, p10) & (
                code.isin([p10 + c for c in S.ICD10_PROCEDURE_EXACT])
                | code.rlike(java_regex_literal(p10) + S.ICD10_PROCEDURE_PATTERN)
            )
    return conds


def earliest_start(cohort: DataFrame, lookback_days: int) -> Column:
    """A literal lower bound on fact times: midnight of the earliest index date
    minus the lookback.  Implied by every per-patient window, it reaches the
    Parquet scan as a pushed filter, so row groups or date partitions wholly
    before it are skipped."""
    first = cohort.agg(F.min("admission_date").alias("d")).first()["d"]
    if first is None:
        return F.lit(False)
    start = dt.datetime.combine(first - dt.timedelta(days=lookback_days), dt.time())
    return F.col("start_date") >= timestamp_ntz_literal(start)


def _longest_lookback(spec: ObservationSpec, branches: set) -> int:
    days = {
        DIAG_ICD9: spec.diagnosis_lookback,
        DIAG_ICD10: spec.diagnosis_lookback,
        MED_CLASS: spec.medication_lookback,
        LAB_LOINC: spec.lab_lookback,
        PROC_ICD9: spec.procedure_lookback,
        PROC_ICD10: spec.procedure_lookback,
    }
    return max([days[b] for b in branches] or [0])


_TARGET = (
    "struct<concept_type:string,concept_code:string,scale_factor:decimal(18,6),"
    "lookback:int,is_lab:boolean>"
)


def _target(concept_type: str, code: Column, lookback: int, factor=None, is_lab: bool = False) -> Column:
    """An observation a fact can feed: type, code, lab factor, window and kind."""
    return F.struct(
        F.lit(concept_type).alias("concept_type"),
        code.cast("string").alias("concept_code"),
        (factor if factor is not None else F.lit(None)).cast("decimal(18,6)").alias("scale_factor"),
        F.lit(lookback).cast("int").alias("lookback"),
        F.lit(is_lab).alias("is_lab"),
    )


def code_targets(med_map: DataFrame | None, lab_map: DataFrame | None, spec: ObservationSpec) -> DataFrame | None:
    """One row per local code with the observations a fact of that code feeds
    (medication classes and LOINC codes with their factors).  Small: built
    from the maps, grouped by code, repeated map rows counted once."""
    parts = []
    if med_map is not None:
        parts.append(
            med_map.select(
                F.col("local_med_code").alias("_code"),
                _target(MED_CLASS, F.col("med_class"), spec.medication_lookback).alias("_t"),
                F.lit(None).cast("string").alias("_row"),
            )
        )
    if lab_map is not None:
        # a lab map row listed twice counts once; distinct rows all count
        row_text = F.to_json(F.struct("loinc", "local_lab_code", "scale_factor", "lab_units", "lab_name"))
        parts.append(
            lab_map.select(
                F.col("local_lab_code").alias("_code"),
                _target(LAB_LOINC, F.col("loinc"), spec.lab_lookback, F.col("scale_factor"), True).alias("_t"),
                row_text.alias("_row"),
            )
        )
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("_code").agg(F.collect_set(F.struct("_t", "_row")).alias("_entries")).select(
        "_code", F.col("_entries._t").alias("_targets")
    )


def observation_candidates(
    facts: DataFrame,
    cohort: DataFrame,
    settings: SiteSettings,
    med_map: DataFrame | None,
    lab_map: DataFrame | None,
    spec: ObservationSpec = ObservationSpec(),
    carry: tuple = (),
) -> DataFrame:
    """One row per (fact, observation it feeds): the output key, the value in
    exact 1e-11 units (``v11``) and the readings it stands for (``n``).  Facts
    feeding no branch are dropped; ``carry`` names fact columns to keep.

    ``facts`` may also be the daily sums of :func:`daily_sums`, which give the
    same observations.

    Each fact gets an array of target observations: those of its code in the
    (broadcast) map lookup plus those of any matching code prefix.  The array
    is exploded and each target's own window and value rules are plain
    column expressions, so the whole step stays in generated code.
    """
    branches = set(spec.branches)
    code = F.col("concept_cd")
    readings = F.col("readings") if "readings" in facts.columns else F.lit(1).cast("bigint").alias("readings")
    stored_share = [SHARE] if SHARE in facts.columns else []
    f = facts.select("patient_num", "concept_cd", "start_date", "nval_num", readings, *stored_share, *carry)
    f = f.where(earliest_start(cohort, _longest_lookback(spec, branches)))

    prefix_of = {
        DIAG_ICD9: settings.code_prefix_icd9cm,
        DIAG_ICD10: settings.code_prefix_icd10cm,
    }
    diag = {t: p for t, p in prefix_of.items() if t in branches and prefix_enabled(p)}
    procs = {
        t: c
        for t, c in procedure_conditions(code, settings, spec.procedures).items()
        if t in branches
    }
    med = med_map if MED_CLASS in branches else None
    lab = lab_map if LAB_LOINC in branches else None
    lookup = code_targets(med, lab, spec)

    relevant = F.lit(False)
    for p in diag.values():
        relevant = relevant | starts_with(code, p)
    for c in procs.values():
        relevant = relevant | c
    if lookup is not None:
        bound = (med.select("local_med_code") if med is not None else None)
        if lab is not None:
            lab_codes = lab.select(F.col("local_lab_code").alias("local_med_code"))
            bound = lab_codes if bound is None else bound.unionByName(lab_codes)
        # the lookup has at most one row per map row
        lookup = broadcast_if_small(lookup, MAP_ROW_LIMIT, bound=bound)
        f = f.join(lookup, code == F.col("_code"), "left")
        relevant = relevant | F.col("_targets").isNotNull()
    f = f.where(relevant)

    f = with_index_date(f, cohort).withColumn(
        "days_since_admission", day_offset(F.col("start_date"), F.col("_index")).cast("int")
    )

    fixed: list[Column] = []
    for t, p in diag.items():
        fixed.append(
            F.when(starts_with(code, p), _target(t, after_prefix(code, p, spec.code_length), spec.diagnosis_lookback))
        )
    proc_prefix = {PROC_ICD9: settings.code_prefix_icd9proc, PROC_ICD10: settings.code_prefix_icd10pcs}
    for t, cond in procs.items():
        fixed.append(F.when(cond, _target(t, after_prefix(code, proc_prefix[t]), spec.procedure_lookback)))
    arrays = []
    if fixed:
        arrays.append(F.array(*fixed))
    if lookup is not None:
        arrays.append(F.coalesce(F.col("_targets"), F.array().cast(f"array<{_TARGET}>")))
    if not arrays:
        return f.select("patient_num", "days_since_admission", F.inline(_empty(_CANDIDATE)), *carry)
    targets = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    t = F.col("_t")
    exploded = f.select(
        "patient_num", "days_since_admission", "nval_num", "readings", F.explode(targets).alias("_t"), *carry
    )
    usable = (
        t.isNotNull()
        & (F.col("days_since_admission") >= -t["lookback"])
        & (
            ~t["is_lab"]
            | (F.col("nval_num").isNotNull() & (F.col("nval_num") >= 0) & t["scale_factor"].isNotNull())
        )
    )
    value = F.when(t["is_lab"], scaled_product(F.col("nval_num"), t["scale_factor"])).otherwise(
        scaled_constant(MISSING_VALUE)
    )
    return exploded.where(usable).select(
        "patient_num",
        "days_since_admission",
        t["concept_type"].alias("concept_type"),
        t["concept_code"].alias("concept_code"),
        value.cast("decimal(38,0)").alias("v11"),
        F.when(t["is_lab"], F.col("readings")).otherwise(1).cast("bigint").alias("n"),
        *carry,
    )


def daily_sums(facts: DataFrame, *per: str) -> DataFrame:
    """Facts added up per patient, code and day: ``start_date`` is the day's midnight,
    ``readings`` the number of usable readings and ``nval_num`` their exact sum (NULL
    without any).  Sums of several loads can be added up, and no map or index date is
    needed to make them, so they stay valid when those change.  ``per`` names further
    columns to keep apart, such as the encounter."""
    usable = F.col("nval_num") >= 0
    return (
        facts.withColumn("start_date", F.to_date("start_date").cast("timestamp_ntz"))
        .groupBy(*per, "patient_num", "concept_cd", "start_date")
        .agg(
            F.sum(F.when(usable, F.col("nval_num"))).cast("decimal(28,5)").alias("nval_num"),
            F.count_if(usable).alias("readings"),
        )
    )


SHARE, PATIENT_SHARES = "patient_share", 32
"""Parts a patient's facts are split into where the cohort is joined by shuffle."""


def patient_share() -> Column:
    """The part of its patient's facts that a fact belongs to."""
    return F.pmod(F.xxhash64("concept_cd", "start_date"), F.lit(PATIENT_SHARES)).cast("int")


def with_index_date(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Facts of cohort patients with their index date as ``_index``.

    A cohort too large to broadcast is joined by shuffle, on patient and share: one
    patient can hold a large part of all facts, which then spreads over several tasks.
    Facts stored by these two columns (see :mod:`cohortflow.sources.fact_store`) stay
    where they are.
    """
    index = cohort.select("patient_num", F.col("admission_date").alias("_index"))
    if fits(cohort, PATIENT_ROW_LIMIT):
        return facts.join(F.broadcast(index), "patient_num")
    if SHARE not in facts.columns:
        facts = facts.withColumn(SHARE, patient_share())
    shares = F.explode(F.sequence(F.lit(0), F.lit(PATIENT_SHARES - 1)))
    return facts.join(index.withColumn(SHARE, shares), ["patient_num", SHARE]).drop(SHARE)


def finish_observations(candidates: DataFrame, value_type: str = "decimal(18,5)") -> DataFrame:
    """Aggregate candidate rows to one row per output key with its value.

    A mean that ``numeric(18,5)`` cannot hold has no row: it can only come from a mistyped
    reading or factor.  With the wide ``value_type`` such rows stay, so that the checks can
    report them.
    """
    agg = candidates.groupBy(*KEY).agg(
        F.sum("v11").alias("_s"), F.sum("n").alias("_n")
    )
    rows = agg.select(
        "patient_num",
        "days_since_admission",
        "concept_type",
        "concept_code",
        rounded_mean("_s", "_n", WIDE).alias("value"),
    )
    return rows if value_type == WIDE else within_value_limit(rows, value_type)


def within_value_limit(rows: DataFrame, value_type: str = "decimal(18,5)") -> DataFrame:
    """The rows whose ``value`` fits the output, with the output's type."""
    fits_output = F.col("value").isNull() | (F.abs("value") < VALUE_LIMIT)
    return rows.where(fits_output).withColumn("value", F.col("value").cast(value_type))


def observations(
    facts: DataFrame,
    cohort: DataFrame,
    settings: SiteSettings,
    med_map: DataFrame | None = None,
    lab_map: DataFrame | None = None,
    spec: ObservationSpec = ObservationSpec(),
) -> DataFrame:
    """The chosen observation branches, keyed by (patient, type, code, day)."""
    return finish_observations(
        observation_candidates(facts, cohort, settings, med_map, lab_map, spec), spec.value_type
    )


def only(*branches: str, **kwargs) -> ObservationSpec:
    return ObservationSpec(branches=tuple(branches), **kwargs)


def diagnoses_icd9(facts, cohort, settings, lookback_days=S.DIAGNOSIS_LOOKBACK_DAYS):
    return observations(facts, cohort, settings, spec=only(DIAG_ICD9, diagnosis_lookback=lookback_days))


def diagnoses_icd10(facts, cohort, settings, lookback_days=S.DIAGNOSIS_LOOKBACK_DAYS):
    return observations(facts, cohort, settings, spec=only(DIAG_ICD10, diagnosis_lookback=lookback_days))


def medication_classes(facts, cohort, med_map, lookback_days=S.MEDICATION_LOOKBACK_DAYS):
    return observations(
        facts, cohort, SiteSettings(siteid=""), med_map=med_map,
        spec=only(MED_CLASS, medication_lookback=lookback_days),
    )


def lab_daily_mean(facts, cohort, lab_map, lookback_days=S.LAB_LOOKBACK_DAYS):
    return observations(
        facts, cohort, SiteSettings(siteid=""), lab_map=lab_map,
        spec=only(LAB_LOINC, lab_lookback=lookback_days),
    )


def procedures_icd9(facts, cohort, settings):
    return observations(facts, cohort, settings, spec=only(PROC_ICD9))


def procedures_icd10(facts, cohort, settings):
    return observations(facts, cohort, settings, spec=only(PROC_ICD10))


def procedures_regex(facts, cohort, settings):
    """Both procedure branches under unanchored pattern matching."""
    return observations(facts, cohort, settings, spec=only(PROC_ICD9, PROC_ICD10, procedures="regex"))


def patient_observations(
    facts: DataFrame,
    cohort: DataFrame,
    settings: SiteSettings,
    med_map: DataFrame,
    lab_map: DataFrame,
    procedures: str = "exact",
    **spec,
) -> DataFrame:
    """The long observations table with ``siteid``, from a single fact scan.

    ``spec`` holds further fields of :class:`ObservationSpec`, such as lookbacks."""
    obs = observations(
        facts, cohort, settings, med_map, lab_map, ObservationSpec(procedures=procedures, **spec)
    )
    return obs.select(F.lit(settings.siteid).alias("siteid"), *OUTPUT_COLUMNS)


def union_of_branches(
    facts: DataFrame,
    cohort: DataFrame,
    settings: SiteSettings,
    med_map: DataFrame,
    lab_map: DataFrame,
    branches: Iterable[str] = ALL_BRANCHES,
) -> DataFrame:
    """The same table as the plain union of one query per branch (one fact
    scan each); kept as the comparison for the single-scan plan."""
    parts = [
        observations(facts, cohort, settings, med_map, lab_map, only(b)) for b in branches
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
