"""Declared column types of the extract's inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

DATE_SENTINEL = "1900-01-01"
"""Stands in for a missing date in the outputs, whose columns are all required."""

MISSING_VALUE = -999
"""The value of an observation that carries no number (all but daily lab means)."""

OTHER = "other"
"""Stands in for a missing demographic value."""


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _struct(spec: str) -> T.StructType:
    """A schema from ``"name type, ..."`` (the types used by the extract)."""
    fields = []
    for part in spec.replace("decimal(18,5)", "decimal(18;5)").replace("decimal(18,6)", "decimal(18;6)").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name.replace(";", ",")), True))
    return T.StructType(fields)


FACTS = _struct(
    "patient_num bigint, concept_cd string, start_date timestamp_ntz, nval_num decimal(18,5)"
)
COHORT = _struct(
    "patient_num bigint, admission_date date, severe int, severe_date date, death_date date"
)
ADMISSIONS = _struct("patient_num bigint, admission_date date, discharge_date date")
DEMOGRAPHICS = _struct("patient_num bigint, sex string, age_group string, race string")
DATE_LIST = _struct("d date")
CROSSWALK = _struct(
    "patient_ide string, patient_ide_source string, patient_num bigint, "
    "project_id string, patient_ide_status string"
)
MED_MAP = _struct("med_class string, code_type string, local_med_code string")
LAB_MAP = _struct(
    "loinc string, local_lab_code string, scale_factor decimal(18,6), "
    "lab_units string, lab_name string"
)
CODE_MAP = _struct("code string, local_code string")
SITE_CONFIG = _struct(
    "siteid string, include_race int, race_in_fact_table int, hispanic_in_fact_table int, "
    "death_data_accurate int, code_prefix_icd9cm string, code_prefix_icd10cm string, "
    "code_prefix_icd9proc string, code_prefix_icd10pcs string, obfuscation_blur int, "
    "obfuscation_small_count_mask int, obfuscation_small_count_delete int, "
    "obfuscation_demographics int, output_as_columns int, output_as_csv int"
)

INPUT_TABLES = {
    "observation_fact": FACTS,
    "covid_cohort": COHORT,
    "covid_admissions": ADMISSIONS,
    "covid_demographics": DEMOGRAPHICS,
    "patient_crosswalk": CROSSWALK,
    "date_list": DATE_LIST,
}
MAP_TABLES = {
    "site_config": SITE_CONFIG,
    "code_map": CODE_MAP,
    "med_map": MED_MAP,
    "lab_map": LAB_MAP,
}

# Columns that must be present for a row to take part in the extract.
REQUIRED_INPUT_COLUMNS = {
    "observation_fact": ["patient_num", "concept_cd", "start_date"],
    "covid_cohort": ["patient_num", "admission_date", "severe"],
    "covid_admissions": ["patient_num", "admission_date"],
    "covid_demographics": [],
    "patient_crosswalk": [],
    "date_list": ["d"],
}

PATIENT_SUMMARY = _struct(
    "siteid string, patient_num bigint, admission_date date, days_since_admission int, "
    "last_discharge_date date, still_in_hospital int, severe_date date, severe int, "
    "death_date date, deceased int, sex string, age_group string, race string, "
    "race_collected int"
)
CLINICAL_COURSE = _struct(
    "siteid string, patient_num bigint, days_since_admission int, calendar_date date, "
    "in_hospital int, severe int, deceased int"
)
PATIENT_OBSERVATIONS = _struct(
    "siteid string, patient_num bigint, days_since_admission int, concept_type string, "
    "concept_code string, value decimal(18,5)"
)
PATIENT_MAPPING = _struct("siteid string, patient_num bigint, study_num bigint")

OUTPUT_SCHEMAS = {
    "patient_summary": PATIENT_SUMMARY,
    "clinical_course": CLINICAL_COURSE,
    "patient_observations": PATIENT_OBSERVATIONS,
    "patient_mapping": PATIENT_MAPPING,
}

# Primary keys of the four outputs, in the order used for delivery.
OUTPUT_KEYS = {
    "patient_summary": ["patient_num"],
    "clinical_course": ["patient_num", "days_since_admission"],
    "patient_observations": [
        "patient_num",
        "concept_type",
        "concept_code",
        "days_since_admission",
    ],
    "patient_mapping": ["patient_num", "study_num"],
}

# Delivery order of each output.
OUTPUT_ORDER = {
    "patient_summary": ["admission_date", "patient_num"],
    "clinical_course": ["patient_num", "days_since_admission"],
    "patient_observations": [
        "patient_num",
        "concept_type",
        "concept_code",
        "days_since_admission",
    ],
    "patient_mapping": ["patient_num", "study_num"],
}

# Names of the saved tables and exported files.
OUTPUT_FILE_NAMES = {
    "patient_summary": "LocalPatientSummary",
    "clinical_course": "LocalPatientClinicalCourse",
    "patient_observations": "LocalPatientObservations",
    "patient_mapping": "LocalPatientMapping",
}

TEXT_WIDTH = 50
"""Declared width of the outputs' text columns."""
