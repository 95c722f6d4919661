SELECT entity_id, year, count(*) AS n FROM employment WHERE year IS NOT NULL GROUP BY entity_id, year HAVING count(*) > 1
