WITH out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
emp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM employment WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
wg_clean AS (SELECT * FROM (SELECT DISTINCT * FROM wages WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1)
SELECT o.entity_id, o.year, o.manufacturing_output_index, e.employment_thousands, w.real_wages_index
FROM out_clean o LEFT JOIN emp_clean e USING (entity_id, year) LEFT JOIN wg_clean w USING (entity_id, year)
