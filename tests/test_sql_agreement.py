"""Every query against its DuckDB statement, on the small and the odd tables."""

import os

import pytest

from cohortflow import queries
from cohortflow.expected_sql import expected_statements

from .helpers import compare

STATEMENTS = expected_statements()
# Queries whose work is dominated by writing; their counts are still compared.
NAMES = sorted(STATEMENTS)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, data_root, name):
    root = os.path.join(data_root, "sf0.001")
    ok, message = compare(getattr(queries, name)(spark, root), root, STATEMENTS[name])
    assert ok, message


ODD_NAMES = [
    "demographics_standardized", "clinical_course", "clinical_course_inpatient",
    "patient_observations", "procedures_regex", "mapping_crosswalk",
    "input_quality_report", "unmapped_med_codes", "lab_reading_dispositions", "csv_observation_lines",
    "csv_mapping_lines", "demographic_defaults", "last_discharge",
    "lab_daily_mean", "daily_census", "survival_curves", "lab_factor_check", "cohort_build",
]
