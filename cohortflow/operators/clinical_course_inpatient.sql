WITH cal AS (SELECT DISTINCT d FROM date_list WHERE d IS NOT NULL),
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
SELECT * FROM sparse
