"""cohortflow: a Spark engine for patient-level cohort extracts.

Given a cohort of hospitalised patients, their stays, demographic rows, a large
table of coded clinical facts and a site's code maps, it builds

* a per-patient summary (index date, follow-up, discharge status, outcomes,
  demographics),
* a day-by-day clinical course relative to each patient's index date,
* a long table of diagnoses, medication classes, daily lab means and
  procedures, timed in days from the index date,
* a study-number mapping used to replace patient numbers,

then checks, saves and exports those tables.  Every operator is a function of
DataFrames built from Spark's built-in expressions, so Catalyst plans it and
the work is spread over the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
