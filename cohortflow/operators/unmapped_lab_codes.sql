SELECT f.concept_cd, count(*) AS fact_rows, count(DISTINCT f.patient_num) AS patients, count(f.nval_num) AS numeric_rows,
       min(f.start_date) AS first_start, max(f.start_date) AS last_start
FROM observation_fact f
WHERE f.patient_num IN (SELECT patient_num FROM covid_cohort)
  AND starts_with(f.concept_cd, 'LAB:')
  AND f.concept_cd NOT IN (SELECT local_lab_code FROM lab_map)
GROUP BY f.concept_cd
