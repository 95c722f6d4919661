WITH cur AS (SELECT series_code, source, entity_id, year, value, revised_at
    FROM (SELECT DISTINCT series_code, source, entity_id, year, value, revised_at FROM observations WHERE year IS NOT NULL AND series_code IN ('HK1001', 'HL1001', 'HP1001'))
    QUALIFY revised_at = max(revised_at) OVER (PARTITION BY series_code, entity_id, year)
        AND count(*) OVER (PARTITION BY series_code, entity_id, year, revised_at) = 1),
inputs AS (
    SELECT k.entity_id, k.year, k.value AS capital, l.value AS labor, p.value AS product
    FROM cur k
    JOIN cur l ON l.entity_id = k.entity_id AND l.year = k.year AND l.series_code = 'HL1001'
    JOIN cur p ON p.entity_id = k.entity_id AND p.year = k.year AND p.series_code = 'HP1001'
    WHERE k.series_code = 'HK1001'
)
SELECT entity_id, year, capital, labor, product FROM inputs
