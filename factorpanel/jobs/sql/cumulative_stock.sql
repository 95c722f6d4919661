SELECT entity_id, year, annual_increase_1880usd_musd,
       4062.0 + coalesce(CAST(sum(CAST(annual_increase_1880usd_musd AS DECIMAL(38,10))) OVER (PARTITION BY entity_id ORDER BY year ASC NULLS LAST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE), 0) AS total_fixed_capital_1880_dollars
FROM capital_additions
