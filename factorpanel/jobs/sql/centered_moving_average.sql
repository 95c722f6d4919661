WITH out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1)
SELECT entity_id, year, avg(manufacturing_output_index) OVER (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS output_trend FROM out_clean
