SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission, 'PROC-ICD10' AS concept_type,
           substr(f.concept_cd, length(s.code_prefix_icd10pcs) + 1) AS concept_code, CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num CROSS JOIN site_config s
    WHERE coalesce(s.code_prefix_icd10pcs, '') <> ''
      AND (f.concept_cd = s.code_prefix_icd10pcs || '0BH17EZ'
           OR starts_with(f.concept_cd, s.code_prefix_icd10pcs || '5A093')
           OR starts_with(f.concept_cd, s.code_prefix_icd10pcs || '5A094')
           OR starts_with(f.concept_cd, s.code_prefix_icd10pcs || '5A095'))
      AND f.start_date >= CAST(c.admission_date - 0 AS TIMESTAMP)
