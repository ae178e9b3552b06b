WITH tests AS (
    SELECT patient_num, CAST(min(start_date) AS DATE) AS test_date
    FROM observation_fact
    WHERE concept_cd IN (SELECT local_code FROM code_map WHERE code = 'covidpos')
    GROUP BY patient_num
),
cohort AS (
    SELECT t.patient_num, t.test_date, min(a.admission_date) AS admission_date
    FROM tests t JOIN covid_admissions a ON a.patient_num = t.patient_num
    WHERE a.admission_date BETWEEN t.test_date - 7 AND t.test_date + 14
    GROUP BY t.patient_num, t.test_date
),
procedures AS (
    SELECT f.patient_num, CAST(f.start_date AS DATE) AS day
    FROM observation_fact f CROSS JOIN site_config s
    WHERE (coalesce(s.code_prefix_icd9proc, '') <> ''
           AND f.concept_cd IN (s.code_prefix_icd9proc || '96.04', s.code_prefix_icd9proc || '96.70',
                                s.code_prefix_icd9proc || '96.71', s.code_prefix_icd9proc || '96.72'))
       OR (coalesce(s.code_prefix_icd10pcs, '') <> ''
           AND (f.concept_cd = s.code_prefix_icd10pcs || '0BH17EZ'
                OR regexp_matches(substr(f.concept_cd, length(s.code_prefix_icd10pcs) + 1), '^5A09[345]')
                   AND starts_with(f.concept_cd, s.code_prefix_icd10pcs)))
)
SELECT c.patient_num, c.test_date, c.admission_date, CAST(count(p.day) > 0 AS INTEGER) AS severe, min(p.day) AS severe_date
FROM cohort c LEFT JOIN procedures p ON p.patient_num = c.patient_num AND p.day >= c.admission_date
GROUP BY c.patient_num, c.test_date, c.admission_date
