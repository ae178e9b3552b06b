SELECT 'observation_fact' AS input_table, count(*) AS rows_read,
       count(*) FILTER (WHERE patient_num IS NOT NULL AND concept_cd IS NOT NULL AND start_date IS NOT NULL) AS rows_kept,
       count(*) FILTER (WHERE patient_num IS NULL OR concept_cd IS NULL OR start_date IS NULL) AS rows_quarantined
FROM observation_fact
UNION ALL SELECT 'covid_cohort', count(*),
       count(*) FILTER (WHERE patient_num IS NOT NULL AND admission_date IS NOT NULL AND severe IS NOT NULL),
       count(*) FILTER (WHERE patient_num IS NULL OR admission_date IS NULL OR severe IS NULL)
FROM covid_cohort
UNION ALL SELECT 'covid_admissions', count(*),
       count(*) FILTER (WHERE patient_num IS NOT NULL AND admission_date IS NOT NULL),
       count(*) FILTER (WHERE patient_num IS NULL OR admission_date IS NULL)
FROM covid_admissions
UNION ALL SELECT 'covid_demographics', count(*), count(*), 0 FROM covid_demographics
UNION ALL SELECT 'patient_crosswalk', count(*), count(*), 0 FROM patient_crosswalk
UNION ALL SELECT 'date_list', count(*), count(d), count(*) - count(d) FROM date_list
