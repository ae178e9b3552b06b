SELECT patient_num, CAST(severe AS INTEGER) AS severe,
       coalesce(severe_date, DATE '1900-01-01') AS severe_date,
       coalesce(death_date, DATE '1900-01-01') AS death_date,
       CAST(CASE WHEN death_date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS deceased
FROM covid_cohort
