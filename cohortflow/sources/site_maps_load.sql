SELECT 'site_config' AS map_table, count(*) AS rows_loaded, count(*) AS distinct_local_codes FROM (SELECT DISTINCT * FROM site_config)
UNION ALL SELECT 'code_map', count(*), count(DISTINCT local_code) FROM (SELECT DISTINCT * FROM code_map)
UNION ALL SELECT 'med_map', count(*), count(DISTINCT local_med_code) FROM (SELECT DISTINCT * FROM med_map)
UNION ALL SELECT 'lab_map', count(*), count(DISTINCT local_lab_code) FROM (SELECT DISTINCT * FROM lab_map)
