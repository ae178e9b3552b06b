SELECT 'stay_reversed' AS rule, count(*) AS violations FROM covid_admissions WHERE discharge_date < admission_date
UNION ALL SELECT 'stay_null_discharge', count(*) FROM covid_admissions WHERE discharge_date IS NULL
UNION ALL SELECT 'stay_before_index', count(*) FROM covid_admissions a JOIN covid_cohort c ON a.patient_num = c.patient_num WHERE a.admission_date < c.admission_date
UNION ALL SELECT 'cohort_no_stay', count(*) FROM covid_cohort c WHERE NOT EXISTS (SELECT 1 FROM covid_admissions a WHERE a.patient_num = c.patient_num)
UNION ALL SELECT 'death_after_as_of', count(*) FROM covid_cohort WHERE death_date > DATE '2021-07-15'
UNION ALL SELECT 'death_before_index', count(*) FROM covid_cohort WHERE death_date < admission_date
UNION ALL SELECT 'severe_without_date', count(*) FROM covid_cohort WHERE severe = 1 AND severe_date IS NULL
UNION ALL SELECT 'fact_not_in_cohort', count(*) FROM observation_fact f WHERE f.patient_num NOT IN (SELECT patient_num FROM covid_cohort)
UNION ALL SELECT 'fact_after_as_of', count(*) FROM observation_fact WHERE start_date >= TIMESTAMP '2021-07-16 00:00:00'
UNION ALL SELECT 'lab_negative', count(*) FROM observation_fact WHERE nval_num < 0 AND concept_cd IN (SELECT local_lab_code FROM lab_map)
UNION ALL SELECT 'lab_null_value', count(*) FROM observation_fact WHERE nval_num IS NULL AND concept_cd IN (SELECT local_lab_code FROM lab_map)
UNION ALL SELECT 'lab_null_factor', count(*) FROM observation_fact WHERE concept_cd IN (SELECT local_lab_code FROM lab_map WHERE scale_factor IS NULL)
UNION ALL SELECT 'code_over_50', count(*) FROM observation_fact WHERE length(concept_cd) > 50
