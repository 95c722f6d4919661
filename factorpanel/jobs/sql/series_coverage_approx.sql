SELECT series_code, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT entity_id) AS approx_entities
FROM observations
GROUP BY series_code
