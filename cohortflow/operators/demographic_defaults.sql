SELECT c.patient_num, coalesce(g.sex, 'other') AS sex, coalesce(g.age_group, 'other') AS age_group,
       CASE WHEN s.include_race = 0 THEN 'other' ELSE coalesce(g.race, 'other') END AS race,
       CAST(s.include_race AS INTEGER) AS race_collected
FROM covid_cohort c
LEFT JOIN (SELECT patient_num, max(sex) AS sex, max(age_group) AS age_group, max(race) AS race
           FROM covid_demographics GROUP BY patient_num) g ON g.patient_num = c.patient_num
CROSS JOIN site_config s
