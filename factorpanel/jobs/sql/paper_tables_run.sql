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
ann_clean AS (SELECT * FROM (SELECT DISTINCT * FROM business_annals WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
pr_clean AS (SELECT * FROM (SELECT DISTINCT * FROM price_indexes WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
vp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM value_productivity WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
wg_clean AS (SELECT * FROM (SELECT DISTINCT * FROM wages WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
fp AS (
    SELECT e.entity_id, e.year, CAST(round_even((round((((100.0 * e.employment_index_1899_100) / NULLIF(f.capital_index_1899_100, 0))) * 10) / 10 + 0.0), 0) AS INTEGER) AS labor_to_capital_index_1899_100
    FROM empi e JOIN fci f USING (entity_id, year)
),
co AS (
    SELECT e.entity_id, e.year, CAST(round_even(1.01 * (CASE WHEN isnan(pow(e.employment_index_1899_100, 0.75)) THEN NULL ELSE pow(e.employment_index_1899_100, 0.75) END) * (CASE WHEN isnan(pow(f.capital_index_1899_100, 0.25)) THEN NULL ELSE pow(f.capital_index_1899_100, 0.25) END), 0) AS INTEGER) AS product_calculated, o.manufacturing_output_index AS product_recorded,
           (round((100.0 * (1 - ((1.01 * (CASE WHEN isnan(pow(e.employment_index_1899_100, 0.75)) THEN NULL ELSE pow(e.employment_index_1899_100, 0.75) END) * (CASE WHEN isnan(pow(f.capital_index_1899_100, 0.25)) THEN NULL ELSE pow(f.capital_index_1899_100, 0.25) END)) / NULLIF(o.manufacturing_output_index, 0)))) * 10) / 10 + 0.0) AS product_pct_deviation, a.business_annals_note
    FROM ann_clean a JOIN empi e USING (entity_id, year) JOIN fci f USING (entity_id, year) JOIN out_clean o USING (entity_id, year)
),
td_j AS (
    SELECT e.entity_id, e.year, o.manufacturing_output_index AS p, 1.01 * (CASE WHEN isnan(pow(e.employment_index_1899_100, 0.75)) THEN NULL ELSE pow(e.employment_index_1899_100, 0.75) END) * (CASE WHEN isnan(pow(f.capital_index_1899_100, 0.25)) THEN NULL ELSE pow(f.capital_index_1899_100, 0.25) END) AS q
    FROM empi e JOIN fci f USING (entity_id, year) JOIN out_clean o USING (entity_id, year)
),
td_all AS (
    SELECT entity_id, year,
           (round((p - avg(p) OVER (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)) * 10) / 10 + 0.0) AS recorded_product_deviation_from_trend,
           (round((q - avg(q) OVER (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)) * 10) / 10 + 0.0) AS calculated_product_deviation_from_trend,
           min(year) OVER (PARTITION BY entity_id) AS y0, max(year) OVER (PARTITION BY entity_id) AS y1
    FROM td_j
),
td AS (SELECT entity_id, year, recorded_product_deviation_from_trend, calculated_product_deviation_from_trend FROM td_all WHERE year > y0 AND year < y1),
ae AS (
    SELECT e.entity_id, e.year, o.manufacturing_output_index AS recorded_product_index,
           CAST(round_even((round((1.01 * (CASE WHEN isnan(pow(e.employment_index_1899_100, 2.0 / 3.0)) THEN NULL ELSE pow(e.employment_index_1899_100, 2.0 / 3.0) END) * (CASE WHEN isnan(pow(f.capital_index_1899_100, 1.0 / 3.0)) THEN NULL ELSE pow(f.capital_index_1899_100, 1.0 / 3.0) END)) * 10) / 10 + 0.0), 0) AS INTEGER) AS calculated_product_index,
           (round((100.0 * (1 - ((1.01 * (CASE WHEN isnan(pow(e.employment_index_1899_100, 2.0 / 3.0)) THEN NULL ELSE pow(e.employment_index_1899_100, 2.0 / 3.0) END) * (CASE WHEN isnan(pow(f.capital_index_1899_100, 1.0 / 3.0)) THEN NULL ELSE pow(f.capital_index_1899_100, 1.0 / 3.0) END)) / NULLIF(o.manufacturing_output_index, 0)))) * 10) / 10 + 0.0) AS calculated_vs_recorded_product_deviation_pct
    FROM empi e JOIN fci f USING (entity_id, year) JOIN out_clean o USING (entity_id, year)
),
vp_r AS (
    SELECT p.entity_id, p.year, p.price_mfg_index, p.price_all_commodities_index,
           CAST(round(((100.0 * p.price_mfg_index) / NULLIF(p.price_all_commodities_index, 0))) AS INTEGER) AS price_ratio_mfg_to_all_index,
           o.manufacturing_output_index AS p_out
    FROM pr_clean p JOIN out_clean o USING (entity_id, year)
),
vpt AS (
    SELECT entity_id, year, price_mfg_index, price_all_commodities_index, price_ratio_mfg_to_all_index,
           CAST(round(p_out * price_ratio_mfg_to_all_index / 100.0) AS INTEGER) AS value_product_total_index
    FROM vp_r
),
wv AS (
    SELECT v.entity_id, v.year, v.value_product_per_worker_index, w.real_wages_index,
           (round((((100.0 * (w.real_wages_index - v.value_product_per_worker_index)) / NULLIF(v.value_product_per_worker_index, 0))) * 10) / 10 + 0.0) AS real_wages_deviation_from_productivity_pct,
           w.business_annals_note
    FROM vp_clean v JOIN wg_clean w USING (entity_id, year)
)
SELECT td.entity_id, td.year, fp.labor_to_capital_index_1899_100, co.product_recorded, co.product_calculated, co.product_pct_deviation,
       td.recorded_product_deviation_from_trend, td.calculated_product_deviation_from_trend,
       ae.recorded_product_index, ae.calculated_product_index, ae.calculated_vs_recorded_product_deviation_pct,
       vpt.value_product_total_index, vp_clean.value_product_per_worker_index,
       wv.value_product_per_worker_index AS value_product_per_worker_index_1, wv.real_wages_index,
       wv.real_wages_deviation_from_productivity_pct, wv.business_annals_note
FROM td
LEFT JOIN fp USING (entity_id, year)
LEFT JOIN co USING (entity_id, year)
LEFT JOIN ae USING (entity_id, year)
LEFT JOIN vpt USING (entity_id, year)
LEFT JOIN vp_clean USING (entity_id, year)
LEFT JOIN wv USING (entity_id, year)
