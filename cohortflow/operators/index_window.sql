SELECT f.patient_num, f.concept_cd, f.start_date, f.nval_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission
FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num
WHERE f.start_date >= CAST(c.admission_date - 365 AS TIMESTAMP)
