WITH summary_patients AS (
    SELECT c.* FROM covid_cohort c
    WHERE c.patient_num IN (SELECT patient_num FROM covid_admissions)
),
cal AS (SELECT DISTINCT d FROM date_list WHERE d IS NOT NULL)

SELECT p.patient_num, CAST(date_diff('day', p.admission_date, cal.d) AS INTEGER) AS days_since_admission,
       cal.d AS calendar_date
FROM summary_patients p JOIN cal ON cal.d >= p.admission_date
