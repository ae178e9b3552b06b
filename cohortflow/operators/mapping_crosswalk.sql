WITH summary_patients AS (
    SELECT c.* FROM covid_cohort c
    WHERE c.patient_num IN (SELECT patient_num FROM covid_admissions)
),
xmapping AS (
    SELECT DISTINCT (SELECT siteid FROM site_config) AS siteid, p.patient_num, x.patient_num AS study_num
    FROM patient_crosswalk x JOIN (SELECT DISTINCT patient_num FROM summary_patients) p
      ON x.patient_ide = CAST(p.patient_num AS VARCHAR)
)
SELECT * FROM xmapping
