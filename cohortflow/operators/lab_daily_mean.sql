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
