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
),
emp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM employment WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
empi AS (
    SELECT entity_id, year, employment_thousands,
           CAST(round(((100.0 * employment_thousands) / NULLIF(first_value(employment_thousands) OVER (PARTITION BY entity_id ORDER BY year), 0))) AS INTEGER) AS employment_index_1899_100
    FROM emp_clean
),
out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
ae AS (
    SELECT e.entity_id, e.year, o.manufacturing_output_index AS recorded_product_index,
           CAST(round_even((round((1.01 * (CASE WHEN isnan(pow(e.employment_index_1899_100, 2.0 / 3.0)) THEN NULL ELSE pow(e.employment_index_1899_100, 2.0 / 3.0) END) * (CASE WHEN isnan(pow(f.capital_index_1899_100, 1.0 / 3.0)) THEN NULL ELSE pow(f.capital_index_1899_100, 1.0 / 3.0) END)) * 10) / 10 + 0.0), 0) AS INTEGER) AS calculated_product_index,
           (round((100.0 * (1 - ((1.01 * (CASE WHEN isnan(pow(e.employment_index_1899_100, 2.0 / 3.0)) THEN NULL ELSE pow(e.employment_index_1899_100, 2.0 / 3.0) END) * (CASE WHEN isnan(pow(f.capital_index_1899_100, 1.0 / 3.0)) THEN NULL ELSE pow(f.capital_index_1899_100, 1.0 / 3.0) END)) / NULLIF(o.manufacturing_output_index, 0)))) * 10) / 10 + 0.0) AS calculated_vs_recorded_product_deviation_pct
    FROM empi e JOIN fci f USING (entity_id, year) JOIN out_clean o USING (entity_id, year)
)
SELECT * FROM ae
