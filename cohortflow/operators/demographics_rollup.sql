SELECT patient_num, max(sex) AS sex, max(age_group) AS age_group, max(race) AS race
FROM covid_demographics GROUP BY patient_num
