"""A small hand-checked case: four patients, their stays and 21 facts.

All rows are made up for the tests.  Dates are in 2020 unless stated; the
extract date is 2020-04-10 and the calendar runs 2020-04-01 to 2020-04-10.
"""

import datetime as dt
from decimal import Decimal

from cohortflow import schemas
from cohortflow.settings import SiteSettings

D = dt.date
TS = dt.datetime
AS_OF = D(2020, 4, 10)
SECRET = "fixture"
SETTINGS = SiteSettings(siteid="TEST", include_race=1)

COHORT = [
    (2, D(2020, 4, 1), 1, D(2020, 4, 3), None),
    (10, D(2020, 4, 5), 0, None, None),
    (30, D(2020, 4, 7), 1, None, D(2020, 4, 9)),
    (40, D(2020, 4, 8), 0, None, None),
]
ADMISSIONS = [
    (2, D(2020, 4, 1), D(2020, 4, 3)),
    (2, D(2020, 4, 2), D(2020, 4, 4)),
    (2, D(2020, 4, 8), D(2020, 4, 9)),
    (10, D(2020, 4, 3), D(2020, 4, 6)),
    (10, D(2020, 4, 7), D(2020, 4, 10)),
    (30, D(2020, 4, 7), D(2020, 4, 9)),
]
DEMOGRAPHICS = [
    (2, "female", None, "hispanic_latino"),
    (2, None, "26to49", None),
    (2, None, None, "white"),
    (10, "male", "50to69", None),
]
DATE_LIST = [(D(2020, 4, day),) for day in range(1, 11)]

N = None
FACTS = [
    (2, "ICD10:J12.89", TS(2020, 4, 1, 8), N),
    (2, "ICD10:J12.81", TS(2020, 4, 1, 17), N),
    (2, "ICD9:250.00", TS(2019, 4, 2, 0, 0), N),
    (2, "ICD9:401.9", TS(2019, 4, 1, 23, 59), N),
    (2, "MED:1", TS(2020, 3, 31, 23, 59), N),
    (2, "MED:9", TS(2020, 4, 1, 9), N),
    (2, "LAB:A", TS(2020, 4, 2, 6), Decimal("1.5")),
    (2, "LAB:B", TS(2020, 4, 2, 18), Decimal("20")),
    (2, "LAB:B", TS(2020, 4, 2, 19), Decimal("-1")),
    (2, "LAB:B", TS(2020, 4, 2, 20), N),
    (2, "LAB:B", TS(2020, 2, 1, 0, 0), Decimal("0")),
    (2, "LAB:B", TS(2020, 1, 31, 23, 59), Decimal("5")),
    (2, "LAB:N", TS(2020, 4, 3, 10), Decimal("80")),
    (2, "ICD9PROC:96.71", TS(2020, 4, 3, 10), N),
    (2, "ICD9PROC:96.712", TS(2020, 4, 3, 10), N),
    (2, "ICD9PROC:96.04", TS(2020, 3, 31, 23, 59), N),
    (2, "ICD10PROC:5A0945Z", TS(2020, 4, 3, 10), N),
    (30, "ICD10PROC:0BH17EZ", TS(2020, 4, 7, 0, 0), N),
    (30, "ICD10PROC:5A1945Z", TS(2020, 4, 8, 10), N),
    (40, "ICD10:U07.1", TS(2020, 4, 8, 10), N),
    (99, "ICD10:U07.1", TS(2020, 4, 8, 10), N),
]
MED_MAP = [("ACEI", "Custom", "MED:1")]
LAB_MAP = [
    ("1988-5", "LAB:A", Decimal("10"), "mg/L", None),
    ("1988-5", "LAB:B", Decimal("1"), "mg/L", None),
    ("2703-7", "LAB:N", None, None, None),
]


def frames(spark):
    return dict(
        cohort=spark.createDataFrame(COHORT, schemas.COHORT),
        admissions=spark.createDataFrame(ADMISSIONS, schemas.ADMISSIONS),
        demographics=spark.createDataFrame(DEMOGRAPHICS, schemas.DEMOGRAPHICS),
        date_list=spark.createDataFrame(DATE_LIST, schemas.DATE_LIST),
        facts=spark.createDataFrame(FACTS, schemas.FACTS),
        med_map=spark.createDataFrame(MED_MAP, schemas.MED_MAP),
        lab_map=spark.createDataFrame(LAB_MAP, schemas.LAB_MAP),
    )
