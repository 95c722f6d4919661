SELECT entity_id, year, (CASE WHEN (manufacturing_output_index) > 0 THEN ln(manufacturing_output_index) END) AS log_value, exp((CASE WHEN (manufacturing_output_index) > 0 THEN ln(manufacturing_output_index) END)) AS exp_log_value FROM output_index
