SELECT DISTINCT code, local_code FROM code_map
