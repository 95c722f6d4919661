WITH pr_clean AS (SELECT * FROM (SELECT DISTINCT * FROM price_indexes WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1)
SELECT entity_id, year, (round((((100.0 * (price_mfg_index - price_all_commodities_index)) / NULLIF(price_all_commodities_index, 0))) * 10) / 10 + 0.0) AS price_deviation_pct FROM pr_clean
