WITH emp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM employment WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
empi AS (
    SELECT entity_id, year, employment_thousands,
           CAST(round(((100.0 * employment_thousands) / NULLIF(first_value(employment_thousands) OVER (PARTITION BY entity_id ORDER BY year), 0))) AS INTEGER) AS employment_index_1899_100
    FROM emp_clean
)
SELECT * FROM empi
