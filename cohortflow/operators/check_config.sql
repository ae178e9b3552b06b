SELECT config_rows, nonzero_obfuscation,
       CAST(CASE WHEN config_rows = 1 AND nonzero_obfuscation = 0 THEN 1 ELSE 0 END AS INTEGER) AS ok
FROM (SELECT count(*) AS config_rows,
       count(*) FILTER (WHERE coalesce(obfuscation_blur <> 0, true) OR coalesce(obfuscation_small_count_mask <> 0, true)
                        OR coalesce(obfuscation_small_count_delete <> 0, true) OR coalesce(obfuscation_demographics <> 0, true)) AS nonzero_obfuscation
FROM site_config) t
