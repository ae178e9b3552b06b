WITH demographics AS (
    SELECT c.patient_num, coalesce(max(d.sex), 'other') AS sex, coalesce(max(d.age_group), 'other') AS age_group,
           CASE WHEN s.include_race = 0 THEN 'other' ELSE coalesce(max(d.race), 'other') END AS race
    FROM covid_cohort c LEFT JOIN covid_demographics d ON d.patient_num = c.patient_num CROSS JOIN site_config s
    GROUP BY c.patient_num, s.include_race
),
followed AS (
    SELECT d.*, coalesce(c.death_date <= DATE '2021-07-15', false) AS died,
           CASE WHEN c.death_date <= DATE '2021-07-15' THEN greatest(c.death_date - c.admission_date, 0)
                ELSE DATE '2021-07-15' - c.admission_date END AS day
    FROM covid_cohort c JOIN demographics d ON d.patient_num = c.patient_num
    WHERE c.admission_date <= DATE '2021-07-15' AND c.patient_num IN (SELECT patient_num FROM covid_admissions)
),
grouped AS (
    SELECT 'all' AS characteristic, 'all' AS level, day, died FROM followed
    UNION ALL SELECT 'sex', sex, day, died FROM followed
    UNION ALL SELECT 'age_group', age_group, day, died FROM followed
    UNION ALL SELECT 'race', race, day, died FROM followed
),
days AS (
    SELECT characteristic, level, day FROM grouped WHERE died
    UNION SELECT characteristic, level, 0 FROM grouped
),
counted AS (
    SELECT d.characteristic, d.level, d.day,
           count(*) FILTER (WHERE g.day >= d.day) AS at_risk, count(*) FILTER (WHERE g.day = d.day AND g.died) AS deaths
    FROM days d JOIN grouped g ON g.characteristic = d.characteristic AND g.level = d.level
    GROUP BY d.characteristic, d.level, d.day
)
SELECT a.characteristic, a.level, CAST(a.day AS INTEGER) AS day, a.at_risk, a.deaths,
       product(1 - b.deaths / b.at_risk) AS survival
FROM counted a JOIN counted b ON b.characteristic = a.characteristic AND b.level = a.level AND b.day <= a.day
GROUP BY a.characteristic, a.level, a.day, a.at_risk, a.deaths
