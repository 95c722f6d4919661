WITH out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
emp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM employment WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
oe AS (SELECT o.entity_id, o.year, o.manufacturing_output_index, e.employment_thousands FROM out_clean o JOIN emp_clean e USING (entity_id, year)),
b AS (SELECT entity_id, manufacturing_output_index AS bp, employment_thousands AS bl FROM oe WHERE year = 1899)
SELECT oe.entity_id, oe.year, ((100.0 * oe.manufacturing_output_index) / NULLIF(b.bp, 0)) AS product_norm, ((100.0 * oe.employment_thousands) / NULLIF(b.bl, 0)) AS labor_norm
FROM oe JOIN b USING (entity_id)
