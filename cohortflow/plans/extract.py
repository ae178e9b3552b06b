"""The whole extract: build the four outputs, replace patient numbers, stamp
the site, check, then save and export.

The outputs are first written to new staging folders; the checks read those
folders, and only then are the catalog tables switched to them and the CSV
files written.  A run that stops midway therefore leaves the previously
published tables untouched, and a rerun writes new folders instead of adding
to half-written ones.  A run with a name keeps a journal: called again after a stop, it
uses the outputs that were finished.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decimals import WIDE
from ..operators import checks as Q
from ..operators.course import calendar, clinical_course, clinical_course_inpatient
from ..operators.identity import (
    mapping_crosswalk,
    mapping_identity,
    mapping_random,
    rekey,
    stamp_site,
    prepared_mapping,
)
from ..operators.observations import patient_observations, within_value_limit
from ..operators.summary import patient_summary, summary_patients
from ..settings import ExtractOptions, SiteSettings
from ..sinks.files import point_tables, run_id, run_together, save_upstream_tables, write_csv_files
from ..sinks.ordering import ordered_tables
from ..sources.site import SiteMaps, site_settings
from ..sources.tables import Inputs
from .journal import Journal

log = logging.getLogger(__name__)

OUTPUTS = ("patient_summary", "clinical_course", "patient_observations", "patient_mapping")


STRICT_CHECKS = ("check_primary_key", "check_not_null", "check_config")
"""Checks that end a strict run; the others only report what was left out."""


class ExtractCheckError(RuntimeError):
    """The outputs break a key or not-null rule and checks are strict."""


@dataclass
class ExtractResult:
    """Where one run's outputs went and what the checks found."""

    tables: dict
    staged: dict
    checks: DataFrame
    mapping_findings: DataFrame | None
    csv_folder: str | None
    counts: DataFrame
    ordered: dict | None = None


def build_outputs(
    inputs: Inputs, maps: SiteMaps, settings: SiteSettings, options: ExtractOptions, value_type: str = "decimal(18,5)"
) -> dict:
    """The four outputs with real patient numbers and ``siteid`` set.

    With the wide ``value_type`` the observations keep values too large for the output.
    """
    siteid = settings.siteid
    summary = patient_summary(
        inputs.cohort,
        inputs.admissions,
        inputs.demographics,
        siteid,
        settings.include_race,
        options.as_of,
        options.rounding,
    )
    cal = calendar(inputs.date_list)
    if options.course == "dense":
        course = clinical_course(inputs.cohort, inputs.admissions, cal, siteid)
    else:
        course = clinical_course_inpatient(inputs.cohort, inputs.admissions, cal, siteid)
    observations = patient_observations(
        inputs.facts, inputs.cohort, settings, maps.med_map, maps.lab_map, options.procedures,
        value_type=value_type, **{f"{kind}_lookback": days for kind, days in options.lookbacks.items()},
    )
    patients = summary_patients(inputs.cohort, inputs.admissions)
    if options.mapping == "random":
        mapping = mapping_random(patients, options.secret, siteid)
    elif options.mapping == "crosswalk":
        if inputs.crosswalk is None:
            raise ValueError("the crosswalk mapping needs the crosswalk input")
        mapping = mapping_crosswalk(patients, inputs.crosswalk, siteid)
    else:
        mapping = mapping_identity(patients, siteid)
    return {
        "patient_summary": summary,
        "clinical_course": course,
        "patient_observations": observations,
        "patient_mapping": mapping,
    }


def replace_patient_numbers(outputs: dict, options: ExtractOptions, siteid: str) -> dict:
    """Rekey summary, course and observations by the mapping (not for identity);
    only usable pairs remain in the mapping itself."""
    if options.mapping == "identity":
        return dict(outputs)
    usable = prepared_mapping(outputs["patient_mapping"])
    out = {
        name: rekey(outputs[name], usable, prepared=True)
        for name in ("patient_summary", "clinical_course", "patient_observations")
    }
    out["patient_mapping"] = stamp_site(usable.select("patient_num", "study_num"), siteid)
    return out


def stage_outputs(spark: SparkSession, final: dict, folder: str) -> dict:
    """Write each output once to a new folder under ``folder`` and return
    the written tables, so later steps read them instead of recomputing.

    The tables are independent Spark jobs and are submitted together, so the
    cluster works on all of them at once."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in final}
    run_together([lambda n=name: final[n].write.mode("errorifexists").parquet(paths[n]) for name in final])
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def stage_checked(spark: SparkSession, final: dict, folder: str, journal: Journal) -> tuple[dict, dict]:
    """Write each output once; NULLs and too wide values are counted during the write.

    Observations whose value is too large are counted, then left out.  Returns the written
    tables, and for each its folder and counts.  Outputs in the ``journal`` are not written
    again.
    """

    def write(name: str) -> dict:
        check = Q.WriteChecks(name)
        rows = check.watch(final[name])
        if "value" in rows.columns:
            rows = within_value_limit(rows)
        place = journal.new_folder(f"{folder}/{name}")
        rows.write.mode("errorifexists").parquet(place)
        return {"folder": place, **check.counts}

    steps = [lambda name=name: journal.step(name, lambda: write(name)) for name in final]
    staged = dict(zip(final, run_together(steps)))
    return {name: spark.read.parquet(done["folder"]) for name, done in staged.items()}, staged


def published_outputs(
    inputs: Inputs, maps: SiteMaps, settings: SiteSettings, options: ExtractOptions
) -> dict:
    """The four outputs after patient numbers are replaced and the site stamped."""
    outputs = build_outputs(inputs, maps, settings, options)
    return {
        name: stamp_site(df, settings.siteid)
        for name, df in replace_patient_numbers(outputs, options, settings.siteid).items()
    }


def run_extract(
    spark: SparkSession,
    inputs: Inputs,
    maps: SiteMaps,
    config: DataFrame,
    options: ExtractOptions,
    root: str,
    upstream: dict | None = None,
    run: str | None = None,
) -> ExtractResult:
    """Run one extract and publish it under ``root``.

    Fails before any work when the configuration is not one row with all
    obfuscation values 0.  ``upstream`` optionally holds the cohort job's
    aggregate tables (DailyCounts, ClinicalCourse, Demographics, Labs,
    Diagnoses, Medications); those given are saved unchanged under the same
    prefix when tables are saved.  With ``output_as_columns`` the result also
    holds the four outputs in delivery order (``ordered``).

    ``run`` names the run.  If a run of that name under ``root`` was stopped, this one goes
    on after its last finished step; the inputs and options must be the same.
    """
    settings = site_settings(config, require_ok=True)
    outputs = build_outputs(inputs, maps, settings, options, WIDE)
    root = root.rstrip("/")
    folder = f"{root}/staging/{run or run_id()}"
    journal = Journal(spark, f"{folder}/_journal", repr((settings, options)))

    def staged_once(name: str, df: DataFrame) -> DataFrame:
        def write() -> dict:
            place = journal.new_folder(f"{folder}/{name}")
            df.write.mode("errorifexists").parquet(place)
            return {"folder": place}

        return spark.read.parquet(journal.step(name, write)["folder"])

    if options.mapping == "crosswalk":
        # read twice below: by the report and by the rekeying
        outputs["patient_observations"] = staged_once("_local", outputs["patient_observations"])
    final = {
        name: stamp_site(df, settings.siteid)
        for name, df in replace_patient_numbers(outputs, options, settings.siteid).items()
    }
    mapping_report = None
    if options.mapping == "crosswalk":
        # Patients the crosswalk leaves without one unshared study number are
        # left out of the rekeyed outputs; report who they are.
        to_map = summary_patients(inputs.cohort, inputs.admissions).select("patient_num").unionByName(
            outputs["patient_observations"].select("patient_num")
        )
        mapping_report = staged_once("_mapping_findings", Q.check_mapping(outputs["patient_mapping"], to_map))
    written, counted = stage_checked(spark, {name: final[name] for name in OUTPUTS}, folder, journal)
    staged = {name: counted[name]["folder"] for name in OUTPUTS}

    found = {
        "check_primary_key": Q.check_primary_key(written).count(),
        "check_not_null": sum(c["nulls"] for c in counted.values()),
        "check_type_bounds": sum(c["too_wide"] for c in counted.values()),
        "check_config": 0,  # else the run would have been refused above
    }
    if mapping_report is not None:
        found["check_mapping"] = mapping_report.count()
    checks = Q.summary_of_counts(spark, found)
    if mapping_report is not None:
        for row in mapping_report.groupBy("kind").count().collect():
            log.warning("crosswalk mapping: %s patients or study numbers: %s", row["kind"], row["count"])
    if found["check_type_bounds"]:
        log.warning("left out or too wide values: %s (see check_type_bounds)", found["check_type_bounds"])
    failed = checks.where((F.col("passed") == 0) & F.col("check_name").isin(*STRICT_CHECKS)).collect()
    if failed:
        message = ", ".join(f"{r['check_name']}={r['findings']}" for r in failed)
        if options.strict_checks:
            raise ExtractCheckError(f"extract checks failed: {message}")
        log.warning("extract checks found problems: %s", message)

    tables = {}
    if options.save_tables:
        tables = point_tables(spark, written, folder, options.save_prefix, staged)
        if upstream:
            save_upstream_tables(spark, upstream, options.save_prefix, f"{root}/upstream")

    csv_folder = None
    want_csv = settings.output_as_csv if options.output_as_csv is None else options.output_as_csv
    if want_csv:
        export = lambda: write_csv_files(spark, written, f"{root}/csv", options.decimals, options.csv_with_siteid)[0]
        csv_folder = journal.step("_csv", lambda: {"folder": export()})["folder"]

    counts = None
    for name in OUTPUTS:
        part = written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("output_table"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    as_columns = settings.output_as_columns if options.output_as_columns is None else options.output_as_columns
    in_order = ordered_tables(written) if as_columns else None
    return ExtractResult(tables, staged, checks, mapping_report, csv_folder, counts, in_order)


__all__ = ["run_extract", "build_outputs", "replace_patient_numbers", "ExtractResult"]
