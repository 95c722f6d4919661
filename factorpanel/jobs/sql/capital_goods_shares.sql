WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM capital_components WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1)
SELECT entity_id, year, specified_capital_goods_value_musd,
       (round((((specified_capital_goods_value_musd * 100.0) / NULLIF(CAST(sum(CAST(specified_capital_goods_value_musd AS DECIMAL(38,10))) OVER (PARTITION BY entity_id) AS DOUBLE), 0))) * 10) / 10 + 0.0) AS specified_capital_goods_pct
FROM c
