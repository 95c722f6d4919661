WITH out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1)
SELECT entity_id, year, manufacturing_output_index FROM out_clean
QUALIFY year > min(year) OVER (PARTITION BY entity_id) AND year < max(year) OVER (PARTITION BY entity_id)
