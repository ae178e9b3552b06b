SELECT patient_num, max(discharge_date) AS last_discharge_date FROM covid_admissions GROUP BY patient_num
