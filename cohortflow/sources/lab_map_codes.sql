SELECT DISTINCT loinc, local_lab_code, scale_factor, lab_units, lab_name FROM lab_map
