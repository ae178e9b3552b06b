SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission,
           'MED-CLASS' AS concept_type, m.med_class AS concept_code, CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num
    JOIN med_map m ON f.concept_cd = m.local_med_code
    WHERE f.start_date >= CAST(c.admission_date - 365 AS TIMESTAMP)
