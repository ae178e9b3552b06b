WITH systems AS (SELECT DISTINCT split_part(local_med_code, ':', 1) AS code_system FROM med_map WHERE contains(local_med_code, ':'))
SELECT f.concept_cd, split_part(f.concept_cd, ':', 1) AS code_system, count(*) AS fact_rows,
       count(DISTINCT f.patient_num) AS patients, min(f.start_date) AS first_start, max(f.start_date) AS last_start
FROM observation_fact f
WHERE f.patient_num IN (SELECT patient_num FROM covid_cohort)
  AND contains(f.concept_cd, ':')
  AND split_part(f.concept_cd, ':', 1) IN (SELECT code_system FROM systems)
  AND f.concept_cd NOT IN (SELECT local_med_code FROM med_map)
GROUP BY f.concept_cd
