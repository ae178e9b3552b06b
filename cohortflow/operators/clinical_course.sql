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
)
SELECT * FROM dense
