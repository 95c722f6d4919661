WITH emp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM employment WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1)
SELECT entity_id, year, (round((((employment_thousands * 100.0) / NULLIF(CAST(sum(CAST(employment_thousands AS DECIMAL(38,10))) OVER (PARTITION BY entity_id) AS DOUBLE), 0))) * 10) / 10 + 0.0) AS employment_share_pct FROM emp_clean
