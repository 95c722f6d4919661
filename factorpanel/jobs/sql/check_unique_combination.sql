SELECT series_code, entity_id, year, count(*) AS n FROM observations GROUP BY series_code, entity_id, year HAVING count(*) > 1
