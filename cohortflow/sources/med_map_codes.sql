SELECT DISTINCT med_class, local_med_code, code_type FROM med_map
