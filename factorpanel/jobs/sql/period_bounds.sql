SELECT entity_id, min(year) AS first_year, max(year) AS last_year FROM output_index GROUP BY entity_id
