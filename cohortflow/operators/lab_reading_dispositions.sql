SELECT m.loinc,
       CASE WHEN f.start_date < CAST(c.admission_date - 60 AS TIMESTAMP) THEN 'too_old'
            WHEN f.nval_num IS NULL THEN 'null_value'
            WHEN f.nval_num < 0 THEN 'negative'
            WHEN m.scale_factor IS NULL THEN 'null_factor'
            ELSE 'used' END AS disposition,
       count(*) AS readings
FROM observation_fact f
JOIN covid_cohort c ON f.patient_num = c.patient_num
JOIN (SELECT DISTINCT * FROM lab_map) m ON f.concept_cd = m.local_lab_code
GROUP BY ALL
