SELECT siteid, CAST(include_race AS INTEGER) AS include_race,
       coalesce(code_prefix_icd9cm, '') AS code_prefix_icd9cm,
       coalesce(code_prefix_icd10cm, '') AS code_prefix_icd10cm,
       coalesce(code_prefix_icd9proc, '') AS code_prefix_icd9proc,
       coalesce(code_prefix_icd10pcs, '') AS code_prefix_icd10pcs,
       CAST(CASE WHEN obfuscation_blur = 0 AND obfuscation_small_count_mask = 0
                  AND obfuscation_small_count_delete = 0 AND obfuscation_demographics = 0
             THEN 1 ELSE 0 END AS INTEGER) AS ok
FROM site_config
