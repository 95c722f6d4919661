WITH cur AS (SELECT series_code, source, entity_id, year, value, revised_at
    FROM (SELECT DISTINCT series_code, source, entity_id, year, value, revised_at FROM observations WHERE year IS NOT NULL AND series_code IN ('HK1002', 'HL1002'))
    QUALIFY revised_at = max(revised_at) OVER (PARTITION BY series_code, entity_id, year)
        AND count(*) OVER (PARTITION BY series_code, entity_id, year, revised_at) = 1)
SELECT c.entity_id, c.year, 1.01 * (CASE WHEN isnan(pow(l.value, 0.75)) THEN NULL ELSE pow(l.value, 0.75) END) * (CASE WHEN isnan(pow(c.value, 0.25)) THEN NULL ELSE pow(c.value, 0.25) END) AS product
FROM cur c JOIN cur l ON l.entity_id = c.entity_id AND l.year = c.year AND l.series_code = 'HL1002'
WHERE c.series_code = 'HK1002'
