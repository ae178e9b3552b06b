WITH m AS (SELECT local_code, min(code) AS code FROM code_map GROUP BY local_code)
SELECT d.patient_num, coalesce(ms.code, d.sex) AS sex, d.age_group, coalesce(mr.code, d.race) AS race
FROM covid_demographics d
LEFT JOIN m ms ON d.sex = ms.local_code
LEFT JOIN m mr ON d.race = mr.local_code
