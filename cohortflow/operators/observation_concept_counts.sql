WITH obs AS (
    SELECT (SELECT siteid FROM site_config) AS siteid, u.* FROM (
    SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission,
           'DIAG-ICD9' AS concept_type,
           substr(f.concept_cd, length(s.code_prefix_icd9cm) + 1, 3) AS concept_code,
           CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num CROSS JOIN site_config s
    WHERE coalesce(s.code_prefix_icd9cm, '') <> '' AND starts_with(f.concept_cd, s.code_prefix_icd9cm) AND f.start_date >= CAST(c.admission_date - 365 AS TIMESTAMP)
    UNION ALL
    SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission,
           'DIAG-ICD10' AS concept_type,
           substr(f.concept_cd, length(s.code_prefix_icd10cm) + 1, 3) AS concept_code,
           CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num CROSS JOIN site_config s
    WHERE coalesce(s.code_prefix_icd10cm, '') <> '' AND starts_with(f.concept_cd, s.code_prefix_icd10cm) AND f.start_date >= CAST(c.admission_date - 365 AS TIMESTAMP)
    UNION ALL
    SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission,
           'MED-CLASS' AS concept_type, m.med_class AS concept_code, CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num
    JOIN med_map m ON f.concept_cd = m.local_med_code
    WHERE f.start_date >= CAST(c.admission_date - 365 AS TIMESTAMP)
    UNION ALL
    SELECT patient_num, days_since_admission, 'LAB-LOINC' AS concept_type, loinc AS concept_code,
           CAST(CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((2 * abs(s) + n * 1000000) // (2 * n * 1000000)) AS DECIMAL(23,0))
                * CAST(0.00001 AS DECIMAL(6,5)) AS DECIMAL(18,5)) AS value
    FROM (
        SELECT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission, m.loinc,
               sum(CAST(f.nval_num * 100000 AS HUGEINT) * CAST(m.scale_factor * 1000000 AS HUGEINT)) AS s,
               count(*) AS n
        FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num
        JOIN (SELECT DISTINCT * FROM lab_map) m ON f.concept_cd = m.local_lab_code
        WHERE f.start_date >= CAST(c.admission_date - 60 AS TIMESTAMP) AND f.nval_num IS NOT NULL AND f.nval_num >= 0 AND m.scale_factor IS NOT NULL
        GROUP BY ALL
    ) t
    UNION ALL
    SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission, 'PROC-ICD9' AS concept_type,
           substr(f.concept_cd, length(s.code_prefix_icd9proc) + 1) AS concept_code, CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num CROSS JOIN site_config s
    WHERE coalesce(s.code_prefix_icd9proc, '') <> ''
      AND f.concept_cd IN (s.code_prefix_icd9proc || '96.04', s.code_prefix_icd9proc || '96.70',
                           s.code_prefix_icd9proc || '96.71', s.code_prefix_icd9proc || '96.72')
      AND f.start_date >= CAST(c.admission_date - 0 AS TIMESTAMP)
    UNION ALL
    SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission, 'PROC-ICD10' AS concept_type,
           substr(f.concept_cd, length(s.code_prefix_icd10pcs) + 1) AS concept_code, CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num CROSS JOIN site_config s
    WHERE coalesce(s.code_prefix_icd10pcs, '') <> ''
      AND (f.concept_cd = s.code_prefix_icd10pcs || '0BH17EZ'
           OR starts_with(f.concept_cd, s.code_prefix_icd10pcs || '5A093')
           OR starts_with(f.concept_cd, s.code_prefix_icd10pcs || '5A094')
           OR starts_with(f.concept_cd, s.code_prefix_icd10pcs || '5A095'))
      AND f.start_date >= CAST(c.admission_date - 0 AS TIMESTAMP)
    ) u
)

SELECT concept_type, concept_code, count(*) AS obs_rows, count(DISTINCT patient_num) AS patients,
       min(days_since_admission) AS first_day, max(days_since_admission) AS last_day
FROM obs GROUP BY concept_type, concept_code
