WITH out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1)
SELECT entity_id, year, CAST(round(((100.0 * manufacturing_output_index) / NULLIF(first_value(manufacturing_output_index) OVER (PARTITION BY entity_id ORDER BY year), 0))) AS INTEGER) AS output_index_first_100 FROM out_clean
