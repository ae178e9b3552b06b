"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the inputs
(``observation_fact.parquet``, ``covid_cohort.parquet``, ...) and returns the
job's result as a DataFrame.  Jobs that write (saved tables, CSV files,
streams) write under a fresh folder inside the session's shared checkpoint
folder.  Defaults: the extract date is 2021-07-15, and follow-up days rounded
to the nearest day are measured to 2021-07-15 12:00.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.decimals import WIDE
from .operators import checks as Q
from .operators import course as C
from .operators import identity as I
from .operators import observations as O
from .operators import profiling as R
from .operators import studies as T
from .operators import summary as P
from .operators.cohort import build_cohort
from .operators.load_counts import refresh_counts
from .plans.extract import build_outputs, published_outputs, run_extract, stage_outputs
from .session import new_run_dir, shared_dir
from .settings import ExtractOptions
from .sinks import csv_lines as K
from .sinks.files import point_tables, write_csv_files
from .sinks.upload_package import write_upload_package
from .sources import inputs_load
from .sources.site import read_config, read_site_maps, settings_frame, site_settings
from .sources.tables import read_inputs, read_table
from .streaming import observations_stream as STREAM
from .streaming.export_stream import keep_exports_current

AS_OF = dt.date(2021, 7, 15)
AS_OF_NOON = dt.datetime(2021, 7, 15, 12, 0)
STUDY_SECRET_SETTING = "spark.cohortflow.studySecret"
SAVE_PREFIX = "P2"


def study_secret(spark: SparkSession) -> str:
    """The secret that study numbers are drawn with: a session setting, else a random one.

    Set it where a later run must give patients the same numbers."""
    return spark.conf.get(STUDY_SECRET_SETTING, None) or secrets.token_hex(32)


class _Ctx:
    """The inputs, maps and settings of one folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.inputs = read_inputs(spark, root)
        self.maps = read_site_maps(spark, root)
        self._config = None
        self._settings = None

    @property
    def config(self):
        if self._config is None:
            self._config = read_config(self.spark, self.root)
        return self._config

    @property
    def settings(self):
        if self._settings is None:
            self._settings = site_settings(self.config, require_ok=False)
        return self._settings

    @property
    def siteid(self) -> str:
        return self.settings.siteid

    def calendar(self):
        return C.calendar(self.inputs.date_list)

    def summary(self, as_of=AS_OF, rounding="calendar"):
        i = self.inputs
        return P.patient_summary(
            i.cohort, i.admissions, i.demographics, self.siteid,
            self.settings.include_race, as_of, rounding,
        )

    def patients(self):
        return P.summary_patients(self.inputs.cohort, self.inputs.admissions)

    def course(self):
        return C.clinical_course(self.inputs.cohort, self.inputs.admissions, self.calendar(), self.siteid)

    def sparse_course(self):
        return C.clinical_course_inpatient(self.inputs.cohort, self.inputs.admissions, self.calendar(), self.siteid)

    def observations(self, procedures="exact"):
        return O.patient_observations(
            self.inputs.facts, self.inputs.cohort, self.settings,
            self.maps.med_map, self.maps.lab_map, procedures,
        )

    def outputs(self, mapping="random"):
        options = ExtractOptions(as_of=AS_OF, secret=study_secret(self.spark), mapping=mapping)
        return build_outputs(self.inputs, self.maps, self.settings, options)


def _ctx(spark, root) -> _Ctx:
    return _Ctx(spark, root)


# Settings and maps

def site_config_settings(spark: SparkSession, root: str) -> DataFrame:
    """The single site configuration row as settings: site id, race collection, the four
    code prefixes (empty = off) and ok = 1 when no obfuscation is asked for. Fails
    unless there is exactly one row."""
    config = read_config(spark, root)
    site_settings(config, require_ok=False)
    return settings_frame(config)


def code_map_pairs(spark, root):
    """Distinct (standard code, local value) pairs of the site's code map, text kept
    exactly."""
    return read_table(spark, root, "code_map").select("code", "local_code").distinct()


def med_map_codes(spark, root):
    """Distinct medication map entries: class, local code and code type."""
    return read_table(spark, root, "med_map").select("med_class", "local_med_code", "code_type").distinct()


def lab_map_codes(spark, root):
    """Distinct lab map rows: LOINC, local code, factor, unit and name."""
    return read_table(spark, root, "lab_map").distinct()


def extract_inputs_load(spark, root):
    """Write every clinical input as a typed table, keeping rows that lack a needed column
    apart; returns rows read, kept and quarantined per input."""
    return inputs_load.load_inputs(spark, root, new_run_dir(spark, "inputs"))


def site_maps_load(spark, root):
    """Validate the site configuration and save it and the three maps as P2_ tables; returns
    rows and distinct local codes per table."""
    return inputs_load.load_site_maps(spark, root, new_run_dir(spark, "site_maps"), f"{SAVE_PREFIX}_")


# Patient summary

def last_discharge(spark, root):
    """Latest discharge date per patient over all stays."""
    return P.last_discharge(read_inputs(spark, root).admissions)


def demographics_rollup(spark, root):
    """One demographic row per patient: the greatest non-NULL sex, age group and race."""
    return P.demographics_rollup(read_inputs(spark, root).demographics)


def follow_up_days(spark, root):
    """Days from each index date to the extract date, by calendar days and rounded to the
    nearest day from 12:00."""
    cohort = read_inputs(spark, root).cohort
    parts = [
        P.follow_up_days(cohort, AS_OF_NOON, r).select(
            "patient_num", F.lit(r).alias("rounding"), "days_since_admission"
        )
        for r in ("calendar", "nearest")
    ]
    return parts[0].unionByName(parts[1])


def stay_status(spark, root):
    """Still in hospital on the extract date (last discharge equals it), with the last
    discharge date or its sentinel."""
    return P.stay_status(read_inputs(spark, root).admissions, AS_OF)


def outcome_flags(spark, root):
    """Severity and death flags per cohort patient, with sentinel dates for missing ones."""
    return P.outcome_flags(read_inputs(spark, root).cohort)


def demographic_defaults(spark, root):
    """Final sex, age group and race per cohort patient ('other' when missing or not
    collected)."""
    c = _ctx(spark, root)
    return P.demographic_defaults(c.inputs.cohort, c.inputs.demographics, c.settings.include_race)


def patient_summary(spark, root):
    """One summary row per cohort patient with a stay."""
    return _ctx(spark, root).summary()


def demographics_standardized(spark, root):
    """Demographic rows with local sex and race values replaced by the site's standard
    codes."""
    c = _ctx(spark, root)
    return P.demographics_standardized(c.inputs.demographics, c.maps.code_map)


# Clinical course

def patient_day_spine(spark, root):
    """One row per summary patient and calendar day from the index date on."""
    c = _ctx(spark, root)
    return C.patient_day_spine(c.patients(), c.calendar()).select(
        "patient_num", "days_since_admission", "calendar_date"
    )


def in_hospital_days(spark, root):
    """The day spine with a flag for days covered by a stay starting on or after the index
    date."""
    c = _ctx(spark, root)
    return C.in_hospital_days(c.inputs.cohort, c.inputs.admissions, c.calendar()).select(
        "patient_num", "days_since_admission", "calendar_date", "in_hospital"
    )


def clinical_course(spark, root):
    """Dense daily course: in hospital, severe and deceased for every calendar day from the
    index date."""
    return _ctx(spark, root).course()


def clinical_course_inpatient(spark, root):
    """Sparse daily course: hospital days only, with ever-severe and ever-deceased flags."""
    return _ctx(spark, root).sparse_course()


def daily_census(spark, root):
    """Per calendar day: summary patients followed, in hospital, severe and deceased."""
    return C.daily_census(_ctx(spark, root).course())


def course_consistency_check(spark, root):
    """Rows where the dense or sparse course breaks its own laws (none when correct)."""
    c = _ctx(spark, root)
    return C.course_violations(c.course(), c.sparse_course())


# Observations

def index_window(spark, root):
    """Facts of cohort patients from 365 days before the index date on, with their day
    offset."""
    i = read_inputs(spark, root)
    return O.index_window(i.facts, i.cohort, 365)


def diagnoses_icd9(spark, root):
    """Distinct ICD-9 diagnosis categories per cohort patient and day (365-day lookback)."""
    c = _ctx(spark, root)
    return O.diagnoses_icd9(c.inputs.facts, c.inputs.cohort, c.settings)


def diagnoses_icd10(spark, root):
    """Distinct ICD-10 diagnosis categories per cohort patient and day (365-day lookback).
    """
    c = _ctx(spark, root)
    return O.diagnoses_icd10(c.inputs.facts, c.inputs.cohort, c.settings)


def medication_classes(spark, root):
    """Distinct medication classes per cohort patient and day (365-day lookback)."""
    c = _ctx(spark, root)
    return O.medication_classes(c.inputs.facts, c.inputs.cohort, c.maps.med_map)


def lab_daily_mean(spark, root):
    """Daily mean standardised lab value per cohort patient and LOINC code (60-day
    lookback)."""
    c = _ctx(spark, root)
    return O.lab_daily_mean(c.inputs.facts, c.inputs.cohort, c.maps.lab_map)


def procedures_icd9(spark, root):
    """Distinct ICD-9 intubation and ventilation procedures from the index date on."""
    c = _ctx(spark, root)
    return O.procedures_icd9(c.inputs.facts, c.inputs.cohort, c.settings)


def procedures_icd10(spark, root):
    """Distinct ICD-10 intubation and ventilation procedures from the index date on."""
    c = _ctx(spark, root)
    return O.procedures_icd10(c.inputs.facts, c.inputs.cohort, c.settings)


def procedures_regex(spark, root):
    """Both procedure systems under unanchored pattern matching."""
    c = _ctx(spark, root)
    return O.procedures_regex(c.inputs.facts, c.inputs.cohort, c.settings)


def patient_observations(spark, root):
    """The long observations table of cohort patients, from one fact scan."""
    return _ctx(spark, root).observations()


# Identifiers

def mapping_random(spark, root):
    """Random study numbers 1..N for the summary patients, fixed by the secret."""
    c = _ctx(spark, root)
    return I.mapping_random(c.patients(), study_secret(spark), c.siteid)


def mapping_crosswalk(spark, root):
    """Study numbers for summary patients from the identifier crosswalk."""
    c = _ctx(spark, root)
    return I.mapping_crosswalk(c.patients(), c.inputs.crosswalk, c.siteid)


def mapping_identity(spark, root):
    """Study number equal to the patient number, for local use."""
    c = _ctx(spark, root)
    return I.mapping_identity(c.patients(), c.siteid)


def rekey_outputs(spark, root):
    """Summary, course and observations with patient numbers replaced by random study
    numbers, as long rows (table, study number, rest of key)."""
    c = _ctx(spark, root)
    out = c.outputs(mapping="random")
    mapping = I.prepared_mapping(out["patient_mapping"])
    parts = []
    for name, key in (
        ("patient_summary", F.lit("")),
        ("clinical_course", F.col("days_since_admission").cast("string")),
        (
            "patient_observations",
            F.concat_ws("|", "concept_type", "concept_code", F.col("days_since_admission").cast("string")),
        ),
    ):
        parts.append(
            I.rekey(out[name], mapping, prepared=True).select(
                F.lit(name).alias("output_table"), "patient_num", key.alias("row_key")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stamp_site(spark, root):
    """Row count and site id of each of the four outputs after stamping."""
    c = _ctx(spark, root)
    out = c.outputs(mapping="random")
    parts = []
    for name, df in out.items():
        stamped = I.stamp_site(df.drop("siteid"), c.siteid)
        parts.append(
            stamped.groupBy("siteid").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("output_table"), "siteid", "rows"
            )
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


# Delivery


def csv_summary_lines(spark, root):
    """The summary as numbered CSV lines, with and without the site id."""
    return K.csv_lines(_ctx(spark, root).summary(), "patient_summary", K.WITH_AND_WITHOUT_SITEID)


def csv_course_lines(spark, root):
    """The dense course as numbered CSV lines, with and without the site id."""
    return K.csv_lines(_ctx(spark, root).course(), "clinical_course", K.WITH_AND_WITHOUT_SITEID)


def csv_observation_lines(spark, root):
    """The observations as numbered CSV lines, with and without the site id, values fixed
    or trimmed."""
    return K.csv_lines(
        _ctx(spark, root).observations(), "patient_observations", K.ALL_OBSERVATION_VARIANTS
    ).select("with_siteid", "decimals", "i", "line")


def csv_mapping_lines(spark, root):
    """The crosswalk mapping as numbered CSV lines, with and without the site id."""
    c = _ctx(spark, root)
    mapping = I.mapping_crosswalk(c.patients(), c.inputs.crosswalk, c.siteid)
    return K.csv_lines(mapping, "patient_mapping", K.WITH_AND_WITHOUT_SITEID)


def _published_outputs(c: _Ctx, folder: str) -> dict:
    """The rekeyed, stamped outputs, written once to ``folder``."""
    options = ExtractOptions(as_of=AS_OF, secret=study_secret(c.spark), mapping="random")
    final = published_outputs(c.inputs, c.maps, c.settings, options)
    return stage_outputs(c.spark, final, folder)


def extract_tables_save(spark, root):
    """Save the rekeyed, stamped outputs as P2-prefixed tables; returns rows per saved
    table."""
    c = _ctx(spark, root)
    folder = new_run_dir(spark, "tables")
    tables = point_tables(spark, _published_outputs(c, folder), folder, SAVE_PREFIX)
    out = None
    for name in tables.values():
        rows = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("saved_table"), "rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def extract_csv_files(spark, root):
    """Write the rekeyed, stamped outputs as ordered CSV files; returns data rows per file.
    """
    c = _ctx(spark, root)
    _, counts = write_csv_files(spark, _published_outputs(c, new_run_dir(spark, "csv_staging")), f"{shared_dir(spark)}/cohortflow/csv")
    return counts


def extract_upload_package(spark, root):
    """One CSV file per table with a manifest, study numbers from the crosswalk; returns each
    file's rows, bytes and CRC-32."""
    c = _ctx(spark, root)
    options = ExtractOptions(as_of=AS_OF, mapping="crosswalk")
    outputs = published_outputs(c.inputs, c.maps, c.settings, options)
    staged = stage_outputs(spark, outputs, new_run_dir(spark, "package_staging"))
    _, files = write_upload_package(spark, staged, new_run_dir(spark, "packages"))
    return files


# Checks

def _check_inputs(c: _Ctx) -> dict:
    """The four outputs with real patient numbers and the crosswalk mapping.

    Values keep their full width, so one that is too large can be reported."""
    outputs = c.outputs(mapping="crosswalk")
    spec = O.ObservationSpec(value_type=WIDE)
    observations = O.observations(c.inputs.facts, c.inputs.cohort, c.settings, c.maps.med_map, c.maps.lab_map, spec)
    observations = observations.select(F.lit(c.siteid).alias("siteid"), *O.OUTPUT_COLUMNS)
    return outputs | {"patient_observations": observations}


def check_primary_key(spark, root):
    """Repeated keys in the four outputs (crosswalk mapping) and in the cohort."""
    c = _ctx(spark, root)
    tables = dict(_check_inputs(c))
    tables["covid_cohort"] = c.inputs.cohort
    return Q.check_primary_key(tables)


def check_not_null(spark, root):
    """NULL count of every column of the four outputs."""
    return Q.check_not_null(_check_inputs(_ctx(spark, root)))


def check_type_bounds(spark, root):
    """Output text over 50 characters and values outside numeric(18,5)."""
    return Q.check_type_bounds(_check_inputs(_ctx(spark, root)))


def check_config(spark, root):
    """Configuration row count, rows asking for obfuscation, and ok."""
    return Q.check_config(read_config(spark, root))


def _patients_to_map(c: _Ctx, observations: DataFrame) -> DataFrame:
    return c.patients().select("patient_num").unionByName(observations.select("patient_num")).distinct()


def check_mapping(spark, root):
    """Patients the crosswalk leaves unmapped or maps twice, and study numbers shared by
    two patients."""
    c = _ctx(spark, root)
    out = _check_inputs(c)
    return Q.check_mapping(out["patient_mapping"], _patients_to_map(c, out["patient_observations"]))


def input_quality_report(spark, root):
    """Counts of known input defects, one row per rule."""
    i = read_inputs(spark, root)
    lab_map = read_table(spark, root, "lab_map")
    return Q.input_quality_report(i.facts, i.cohort, i.admissions, lab_map, AS_OF)


def extract_quality_report(spark, root):
    """Findings and pass flag of every output check."""
    c = _ctx(spark, root)
    # written once, so that five checks don't compute the outputs five times
    out = stage_outputs(spark, _check_inputs(c), new_run_dir(spark, "quality_report"))
    tables = dict(out)
    pk = Q.check_primary_key({**tables, "covid_cohort": c.inputs.cohort})
    return Q.quality_summary(
        pk,
        Q.check_not_null(tables),
        Q.check_type_bounds(tables),
        Q.check_config(c.config),
        Q.check_mapping(out["patient_mapping"], _patients_to_map(c, out["patient_observations"])),
    )


# Whole extracts

def _extract(spark, root, options: ExtractOptions, purpose: str) -> DataFrame:
    c = _ctx(spark, root)
    result = run_extract(spark, c.inputs, c.maps, c.config, options, new_run_dir(spark, purpose))
    return result.counts


def cohort_extract(spark, root):
    """The whole default extract (dense course, random study numbers), saved and exported;
    returns rows per table."""
    options = ExtractOptions(as_of=AS_OF, secret=study_secret(spark), mapping="random")
    return _extract(spark, root, options, "extract")


def cohort_extract_identity(spark, root):
    """The whole extract with patient numbers kept; returns rows per table."""
    options = ExtractOptions(as_of=AS_OF, mapping="identity", save_prefix="P2Local")
    return _extract(spark, root, options, "extract_identity")


def cohort_extract_inpatient_crosswalk(spark, root):
    """The whole extract in its alternative form (sparse course, crosswalk study numbers,
    rounded follow-up, pattern-matched procedures, trimmed CSV numbers)."""
    options = ExtractOptions(
        as_of=AS_OF_NOON,
        mapping="crosswalk",
        course="inpatient",
        rounding="nearest",
        procedures="regex",
        csv_with_siteid=True,
        decimals="trimmed",
        save_prefix="P2Crosswalk",
    )
    return _extract(spark, root, options, "extract_crosswalk")


# Profiles

def unmapped_lab_codes(spark, root):
    """Lab codes of cohort facts missing from the lab map, with their volume."""
    c = _ctx(spark, root)
    return R.unmapped_lab_codes(c.inputs.facts, c.inputs.cohort, c.maps.lab_map)


def unmapped_med_codes(spark, root):
    """Medication-system codes of cohort facts missing from the medication map, with their
    volume."""
    c = _ctx(spark, root)
    return R.unmapped_med_codes(c.inputs.facts, c.inputs.cohort, c.maps.med_map)


def observation_concept_counts(spark, root):
    """Rows, patients and day range per concept of the observations."""
    return R.observation_concept_counts(_ctx(spark, root).observations())


def concept_patients_approx(spark, root):
    """Approximate distinct patients and exact rows per concept code over all facts."""
    return R.concept_patients_approx(read_inputs(spark, root).facts)


def lab_reading_dispositions(spark, root):
    """Per LOINC code, cohort readings used by the daily means and why the others are left
    out."""
    c = _ctx(spark, root)
    return R.lab_reading_dispositions(c.inputs.facts, c.inputs.cohort, c.maps.lab_map)


def extract_refresh_counts(spark, root):
    """Per daily load: facts added, patients affected and observation rows rebuilt."""
    c = _ctx(spark, root)
    facts = read_table(spark, root, "observation_fact", keep_extra=True)
    return refresh_counts(facts, c.inputs.cohort, c.settings, c.maps.med_map, c.maps.lab_map)


# Studies

def hospital_episodes(spark, root):
    """Continuous hospital episodes per patient, merged from overlapping and adjoining stays."""
    i = read_inputs(spark, root)
    return T.hospital_episodes(i.cohort, i.admissions)


def lab_trajectories(spark, root):
    """Quartiles of each lab value per day around admission, for severe and other patients."""
    return T.lab_trajectories(lab_daily_mean(spark, root), read_inputs(spark, root).cohort)


def cohort_characteristics(spark, root):
    """Demographics, outcomes, earlier diagnoses and medication of severe and other patients."""
    c = _ctx(spark, root)
    spec = O.only(O.DIAG_ICD9, O.DIAG_ICD10, O.MED_CLASS)
    earlier = O.observations(c.inputs.facts, c.inputs.cohort, c.settings, med_map=c.maps.med_map, spec=spec)
    return T.cohort_characteristics(c.summary(), earlier)


# Streams

def survival_curves(spark, root):
    """Share of patients alive by days since admission, overall and by demographic group."""
    c = _ctx(spark, root)
    return T.survival_curves(c.summary(), c.inputs.cohort, AS_OF)


def lab_factor_check(spark, root):
    """Each local lab code's unit factor beside the one its readings suggest."""
    return R.lab_factor_check(read_inputs(spark, root).facts, read_table(spark, root, "lab_map"))


def cohort_build(spark, root):
    """A cohort from positive tests, hospital stays and severity procedures."""
    c = _ctx(spark, root)
    return build_cohort(c.inputs.facts, c.inputs.admissions, read_table(spark, root, "code_map"), c.settings)


def _start_stream(c: _Ctx, spec, purpose):
    paths = STREAM.StreamPaths.under(new_run_dir(c.spark, purpose))
    # Fact files land beside each other as observation_fact*.parquet.
    facts = STREAM.fact_stream(c.spark, f"{c.root.rstrip('/')}/observation_fact*.parquet")
    query = STREAM.start_observations_stream(
        facts, c.inputs.cohort, c.settings, c.maps.med_map, c.maps.lab_map, paths, spec
    )
    return query, paths


def _stream(spark, root, spec, purpose, siteid: bool):
    c = _ctx(spark, root)
    query, paths = _start_stream(c, spec, purpose)
    STREAM.run_to_end(query)
    STREAM.merge_candidates(spark, paths)
    return STREAM.current_observations(spark, paths, c.siteid if siteid else None)


def observations_stream(spark, root):
    """The observations maintained from the fact files read as a stream."""
    return _stream(spark, root, O.ObservationSpec(), "observations_stream", True)


def lab_daily_mean_stream(spark, root):
    """The daily lab means maintained from the fact files read as a stream."""
    return _stream(spark, root, STREAM.lab_spec(), "lab_stream", False)


def observations_export_stream(spark, root):
    """The four CSV files, written again as facts arrive from the stream; returns data rows
    per file once all facts are in."""
    c = _ctx(spark, root)
    outputs = c.outputs()
    mapping = I.prepared_mapping(outputs["patient_mapping"])
    fixed = {name: I.rekey(outputs[name], mapping, prepared=True) for name in ("patient_summary", "clinical_course")}
    fixed["patient_mapping"] = mapping.select("patient_num", "study_num")
    fixed = {name: I.stamp_site(df, c.siteid) for name, df in fixed.items()}
    fixed = stage_outputs(spark, fixed, new_run_dir(spark, "export_stream_patients"))
    query, paths = _start_stream(c, O.ObservationSpec(), "export_stream")
    target = f"{new_run_dir(spark, 'export_stream_csv')}/sets"
    return keep_exports_current(query, spark, paths, fixed, mapping, c.siteid, target)
