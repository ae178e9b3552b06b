WITH summary_patients AS (
    SELECT c.* FROM covid_cohort c
    WHERE c.patient_num IN (SELECT patient_num FROM covid_admissions)
)

SELECT (SELECT siteid FROM site_config) AS siteid, patient_num, patient_num AS study_num
FROM (SELECT DISTINCT patient_num FROM summary_patients) p
