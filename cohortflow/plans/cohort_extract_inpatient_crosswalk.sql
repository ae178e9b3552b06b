WITH summary_patients AS (
    SELECT c.* FROM covid_cohort c
    WHERE c.patient_num IN (SELECT patient_num FROM covid_admissions)
),
cal AS (SELECT DISTINCT d FROM date_list WHERE d IS NOT NULL),
sparse AS (
    SELECT DISTINCT s.siteid, c.patient_num,
           CAST(date_diff('day', c.admission_date, cal.d) AS INTEGER) AS days_since_admission,
           cal.d AS calendar_date, 1 AS in_hospital, CAST(c.severe AS INTEGER) AS severe,
           CAST(c.death_date IS NOT NULL AS INTEGER) AS deceased
    FROM covid_cohort c
    JOIN covid_admissions a ON a.patient_num = c.patient_num AND a.admission_date >= c.admission_date
    JOIN cal ON cal.d >= a.admission_date AND cal.d <= a.discharge_date
    CROSS JOIN site_config s
),
obs_regex AS (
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
    WHERE coalesce(s.code_prefix_icd9proc, '') <> '' AND starts_with(f.concept_cd, s.code_prefix_icd9proc)
      AND (f.concept_cd = s.code_prefix_icd9proc || '96.04'
           OR f.concept_cd LIKE '%' || s.code_prefix_icd9proc || '96_70%'
           OR f.concept_cd LIKE '%' || s.code_prefix_icd9proc || '96_71%'
           OR f.concept_cd LIKE '%' || s.code_prefix_icd9proc || '96_72%')
      AND f.start_date >= CAST(c.admission_date - 0 AS TIMESTAMP)
    UNION ALL
    SELECT DISTINCT f.patient_num, CAST(date_diff('day', c.admission_date, CAST(f.start_date AS DATE)) AS INTEGER) AS days_since_admission, 'PROC-ICD10' AS concept_type,
           substr(f.concept_cd, length(s.code_prefix_icd10pcs) + 1) AS concept_code, CAST(-999 AS DECIMAL(18,5)) AS value
    FROM observation_fact f JOIN covid_cohort c ON f.patient_num = c.patient_num CROSS JOIN site_config s
    WHERE coalesce(s.code_prefix_icd10pcs, '') <> '' AND starts_with(f.concept_cd, s.code_prefix_icd10pcs)
      AND (f.concept_cd = s.code_prefix_icd10pcs || '0BH17EZ'
           OR contains(f.concept_cd, s.code_prefix_icd10pcs || '5A093')
           OR contains(f.concept_cd, s.code_prefix_icd10pcs || '5A094')
           OR contains(f.concept_cd, s.code_prefix_icd10pcs || '5A095'))
      AND f.start_date >= CAST(c.admission_date - 0 AS TIMESTAMP)
    ) u
),
xmapping AS (
    SELECT DISTINCT (SELECT siteid FROM site_config) AS siteid, p.patient_num, x.patient_num AS study_num
    FROM patient_crosswalk x JOIN (SELECT DISTINCT patient_num FROM summary_patients) p
      ON x.patient_ide = CAST(p.patient_num AS VARCHAR)
),
usable AS (
    SELECT patient_num, study_num FROM (SELECT DISTINCT patient_num, study_num FROM xmapping) m
    WHERE patient_num IN (SELECT patient_num FROM xmapping GROUP BY patient_num HAVING count(DISTINCT study_num) = 1)
      AND study_num IN (SELECT study_num FROM xmapping GROUP BY study_num HAVING count(DISTINCT patient_num) = 1)
)

SELECT 'patient_summary' AS output_table, count(*) AS row_count FROM summary_patients WHERE patient_num IN (SELECT patient_num FROM usable)
UNION ALL SELECT 'clinical_course', count(*) FROM sparse WHERE patient_num IN (SELECT patient_num FROM usable)
UNION ALL SELECT 'patient_observations', count(*) FROM obs_regex WHERE patient_num IN (SELECT patient_num FROM usable)
UNION ALL SELECT 'patient_mapping', count(*) FROM usable
