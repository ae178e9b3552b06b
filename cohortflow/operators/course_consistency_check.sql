WITH summary_patients AS (
    SELECT c.* FROM covid_cohort c
    WHERE c.patient_num IN (SELECT patient_num FROM covid_admissions)
),
cal AS (SELECT DISTINCT d FROM date_list WHERE d IS NOT NULL),
dense AS (
    SELECT s.siteid, p.patient_num,
           CAST(date_diff('day', p.admission_date, cal.d) AS INTEGER) AS days_since_admission,
           cal.d AS calendar_date,
           CAST(EXISTS (SELECT 1 FROM covid_admissions a
                        WHERE a.patient_num = p.patient_num
                          AND a.admission_date >= p.admission_date
                          AND a.admission_date <= cal.d AND a.discharge_date >= cal.d) AS INTEGER) AS in_hospital,
           CAST(p.severe = 1 AND cal.d >= coalesce(p.severe_date, DATE '1900-01-01') AS INTEGER) AS severe,
           CAST(p.death_date IS NOT NULL AND cal.d >= p.death_date AS INTEGER) AS deceased
    FROM summary_patients p JOIN cal ON cal.d >= p.admission_date CROSS JOIN site_config s
),
sparse AS (
    SELECT DISTINCT s.siteid, c.patient_num,
           CAST(date_diff('day', c.admission_date, cal.d) AS INTEGER) AS days_since_admission,
           cal.d AS calendar_date, 1 AS in_hospital, CAST(c.severe AS INTEGER) AS severe,
           CAST(c.death_date IS NOT NULL AS INTEGER) AS deceased
    FROM covid_cohort c
    JOIN covid_admissions a ON a.patient_num = c.patient_num AND a.admission_date >= c.admission_date
    JOIN cal ON cal.d >= a.admission_date AND cal.d <= a.discharge_date
    CROSS JOIN site_config s
)

SELECT DISTINCT rule, patient_num, days_since_admission FROM (
    SELECT 'flag_falls' AS rule, patient_num, days_since_admission FROM (
        SELECT patient_num, days_since_admission, severe, deceased,
               lag(severe) OVER (PARTITION BY patient_num ORDER BY days_since_admission) AS ps,
               lag(deceased) OVER (PARTITION BY patient_num ORDER BY days_since_admission) AS pd
        FROM dense) t
    WHERE (ps = 1 AND severe = 0) OR (pd = 1 AND deceased = 0)
    UNION ALL
    SELECT 'sparse_not_dense', s.patient_num, s.days_since_admission FROM sparse s
    WHERE NOT EXISTS (SELECT 1 FROM dense d WHERE d.patient_num = s.patient_num
                      AND d.days_since_admission = s.days_since_admission AND d.in_hospital = 1)
    UNION ALL
    SELECT 'dense_not_sparse', d.patient_num, d.days_since_admission FROM dense d
    WHERE d.in_hospital = 1 AND NOT EXISTS (SELECT 1 FROM sparse s WHERE d.patient_num = s.patient_num
                      AND d.days_since_admission = s.days_since_admission)
) v
