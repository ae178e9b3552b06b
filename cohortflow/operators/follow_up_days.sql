SELECT patient_num, 'calendar' AS rounding,
       CAST(date_diff('day', admission_date, DATE '2021-07-15') AS INTEGER) AS days_since_admission
FROM covid_cohort
UNION ALL
SELECT patient_num, 'nearest',
       CAST(floor((2 * date_diff('second', CAST(admission_date AS TIMESTAMP), TIMESTAMP '2021-07-15 12:00:00') + 86400) / 172800.0) AS INTEGER)
FROM covid_cohort
