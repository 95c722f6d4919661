WITH out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
emp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM employment WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
oe AS (SELECT o.entity_id, o.year, o.manufacturing_output_index, e.employment_thousands FROM out_clean o JOIN emp_clean e USING (entity_id, year))
SELECT entity_id, (CASE WHEN isnan(regr_intercept(manufacturing_output_index, employment_thousands)) THEN NULL ELSE regr_intercept(manufacturing_output_index, employment_thousands) END) AS intercept FROM oe GROUP BY entity_id
