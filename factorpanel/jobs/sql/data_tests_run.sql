SELECT 'not_null' AS test, 'capital_additions' AS table_name, 'year' AS column_name, CAST(NULL AS VARCHAR) AS source, count(*) - count(year) AS failures FROM capital_additions
UNION ALL SELECT 'not_null', 'employment', 'year', NULL, count(*) - count(year) FROM employment
UNION ALL SELECT 'not_null', 'output_index', 'year', NULL, count(*) - count(year) FROM output_index
UNION ALL SELECT 'not_null', 'capital_additions', 'annual_increase_1880usd_musd', NULL, count(*) - count(annual_increase_1880usd_musd) FROM capital_additions
UNION ALL SELECT 'unique', 'capital_additions', 'entity_id,year', NULL, count(*) FROM (SELECT entity_id, year FROM capital_additions WHERE year IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'unique', 'employment', 'entity_id,year', NULL, count(*) FROM (SELECT entity_id, year FROM employment WHERE year IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'unique', 'output_index', 'entity_id,year', NULL, count(*) FROM (SELECT entity_id, year FROM output_index WHERE year IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'unique', 'observations', 'series_code,entity_id,year', 'hist', count(*) FROM (SELECT series_code, entity_id, year FROM observations WHERE source = 'hist' GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'unique', 'observations', 'series_code,entity_id,year', 'census', count(*) FROM (SELECT series_code, entity_id, year FROM observations WHERE source = 'census' GROUP BY ALL HAVING count(*) > 1)
