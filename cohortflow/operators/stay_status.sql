SELECT patient_num,
       CASE WHEN m = DATE '2021-07-15' THEN DATE '1900-01-01' ELSE m END AS last_discharge_date,
       CAST(CASE WHEN m = DATE '2021-07-15' THEN 1 ELSE 0 END AS INTEGER) AS still_in_hospital
FROM (SELECT patient_num, max(discharge_date) AS m FROM covid_admissions GROUP BY patient_num) t
