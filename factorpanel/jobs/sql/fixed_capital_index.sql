WITH ca_clean AS (SELECT * FROM (SELECT DISTINCT * FROM capital_additions WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
fci_stock AS (
    SELECT *, 4062.0 + coalesce(CAST(sum(CAST(annual_increase_1880usd_musd AS DECIMAL(38,10))) OVER (PARTITION BY entity_id ORDER BY year
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE), 0) AS total_fixed_capital_1880_dollars
    FROM ca_clean
),
fci AS (
    SELECT s.entity_id, s.year, s.annual_increase_cost_price_musd, s.cost_index_1880eq100, s.annual_increase_1880usd_musd,
           s.total_fixed_capital_1880_dollars,
           CAST(round(((100.0 * s.total_fixed_capital_1880_dollars) / NULLIF(b.total_fixed_capital_1880_dollars, 0))) AS INTEGER) AS capital_index_1899_100
    FROM fci_stock s JOIN (SELECT entity_id, total_fixed_capital_1880_dollars FROM fci_stock WHERE year = 1899) b USING (entity_id)
)
SELECT * FROM fci
