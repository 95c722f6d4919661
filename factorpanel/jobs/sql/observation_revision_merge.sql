SELECT series_code, source, entity_id, year, value, revised_at
    FROM (SELECT DISTINCT series_code, source, entity_id, year, value, revised_at FROM observations WHERE year IS NOT NULL)
    QUALIFY revised_at = max(revised_at) OVER (PARTITION BY series_code, entity_id, year)
        AND count(*) OVER (PARTITION BY series_code, entity_id, year, revised_at) = 1
