WITH entries AS (SELECT DISTINCT loinc, local_lab_code, scale_factor FROM lab_map),
readings AS (SELECT concept_cd, nval_num FROM observation_fact WHERE nval_num > 0),
own AS (SELECT concept_cd, count(*) AS n, median(CAST(nval_num AS DOUBLE)) AS m FROM readings GROUP BY concept_cd),
others AS (
    SELECT p.loinc, p.local_lab_code, median(CAST(r.nval_num * o.scale_factor AS DOUBLE)) AS m
    FROM (SELECT DISTINCT loinc, local_lab_code FROM entries) p
    JOIN entries o ON o.loinc = p.loinc AND o.local_lab_code <> p.local_lab_code AND o.scale_factor IS NOT NULL
    JOIN readings r ON r.concept_cd = o.local_lab_code
    GROUP BY p.loinc, p.local_lab_code
),
rated AS (
    SELECT e.*, coalesce(w.n, 0) AS readings, w.m AS local_median, o.m AS other_median,
           CAST('1e' || CAST(round(log10(o.m / w.m)) AS INTEGER) AS DOUBLE) AS suggested_factor
    FROM entries e
    LEFT JOIN own w ON w.concept_cd = e.local_lab_code
    LEFT JOIN others o ON o.loinc = e.loinc AND o.local_lab_code = e.local_lab_code
)
SELECT *, CASE WHEN suggested_factor IS NULL THEN NULL
               WHEN CAST(scale_factor AS DOUBLE) = suggested_factor THEN 1 ELSE 0 END AS agrees
FROM rated
