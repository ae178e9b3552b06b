SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission,
           'DIAG-ICD10' AS concept_type,
           substr(f.concept_cd, length(s.code_prefix_icd10cm) + 1, 3) AS concept_code,
           CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num CROSS JOIN site_config s
    WHERE coalesce(s.code_prefix_icd10cm, '') <> '' AND starts_with(f.concept_cd, s.code_prefix_icd10cm) AND f.start_date >= CAST(c.admission_date - 365 AS TIMESTAMP)
