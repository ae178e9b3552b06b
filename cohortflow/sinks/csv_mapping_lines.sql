WITH summary_patients AS (
    SELECT c.* FROM covid_cohort c
    WHERE c.patient_num IN (SELECT patient_num FROM covid_admissions)
),
xmapping AS (
    SELECT DISTINCT (SELECT siteid FROM site_config) AS siteid, p.patient_num, x.patient_num AS study_num
    FROM patient_crosswalk x JOIN (SELECT DISTINCT patient_num FROM summary_patients) p
      ON x.patient_ide = CAST(p.patient_num AS VARCHAR)
)

, numbered AS (
    SELECT *, CAST(row_number() OVER (ORDER BY patient_num, study_num) AS BIGINT) AS i FROM xmapping
)
SELECT v.with_siteid, n.i,
       CASE WHEN v.with_siteid = 1 THEN n.siteid || ',' || (CAST(patient_num AS VARCHAR) || ',' || CAST(study_num AS VARCHAR)) ELSE (CAST(patient_num AS VARCHAR) || ',' || CAST(study_num AS VARCHAR)) END AS line
FROM numbered n CROSS JOIN (VALUES (0), (1)) v(with_siteid)
UNION ALL
SELECT v.with_siteid, 0, CASE WHEN v.with_siteid = 1 THEN 'siteid,patient_num,study_num' ELSE 'patient_num,study_num' END
FROM (VALUES (0), (1)) v(with_siteid)
UNION ALL
SELECT v.with_siteid, (SELECT count(*) FROM xmapping) + 1, ''
FROM (VALUES (0), (1)) v(with_siteid)
