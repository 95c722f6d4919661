WITH cur AS (SELECT series_code, source, entity_id, year, value, revised_at
    FROM (SELECT DISTINCT series_code, source, entity_id, year, value, revised_at FROM observations WHERE year IS NOT NULL)
    QUALIFY revised_at = max(revised_at) OVER (PARTITION BY series_code, entity_id, year)
        AND count(*) OVER (PARTITION BY series_code, entity_id, year, revised_at) = 1),
ca_clean AS (SELECT * FROM (SELECT DISTINCT * FROM capital_additions WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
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
specs AS (SELECT DISTINCT * FROM scenarios),
wide_src AS (
    SELECT 'fixed_capital_index' AS table_name, 'capital_index_1899_100' AS column_name, entity_id, year,
           CAST(capital_index_1899_100 AS DOUBLE) AS value FROM fci
    UNION ALL
    SELECT 'employment_index', 'employment_index_1899_100', entity_id, year, CAST(employment_index_1899_100 AS DOUBLE) FROM empi
    UNION ALL
    SELECT 'output_index', 'manufacturing_output_index', entity_id, year, manufacturing_output_index FROM out_clean
),
vals AS (
    SELECT s.scenario, s.base_year, s.factor, c.entity_id, c.year, c.value
    FROM specs s JOIN cur c ON c.series_code = s.series_code WHERE s.layout = 'long'
    UNION ALL
    SELECT s.scenario, s.base_year, s.factor, w.entity_id, w.year, w.value
    FROM specs s JOIN wide_src w ON w.table_name = s.table_name AND w.column_name = s.column_name WHERE s.layout = 'wide'
),
inputs AS (
    SELECT k.scenario, k.base_year, k.entity_id, k.year, k.value AS capital, l.value AS labor, p.value AS product
    FROM vals k
    JOIN vals l ON l.scenario = k.scenario AND l.entity_id = k.entity_id AND l.year = k.year AND l.factor = 'labor'
    JOIN vals p ON p.scenario = k.scenario AND p.entity_id = k.entity_id AND p.year = k.year AND p.factor = 'product'
    WHERE k.factor = 'capital'
),
base AS (
    SELECT scenario, entity_id, capital AS b_capital, labor AS b_labor, product AS b_product FROM inputs WHERE year = base_year
),
norm AS (
    SELECT i.*, ((100.0 * i.capital) / NULLIF(b.b_capital, 0)) AS capital_norm,
           ((100.0 * i.labor) / NULLIF(b.b_labor, 0)) AS labor_norm,
           ((100.0 * i.product) / NULLIF(b.b_product, 0)) AS product_norm
    FROM inputs i JOIN base b USING (scenario, entity_id)
),
m AS (
    SELECT *, ((capital_norm) / NULLIF(labor_norm, 0)) AS labor_capital_intensity,
           ((product_norm) / NULLIF(labor_norm, 0)) AS labor_productivity,
           ((labor_norm) / NULLIF(capital_norm, 0)) AS capital_labor_ratio,
           ((product_norm) / NULLIF(capital_norm, 0)) AS capital_turnover,
           avg(product_norm) OVER (PARTITION BY scenario, entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_trend
    FROM norm
),
est AS (
    SELECT scenario, entity_id, (CASE WHEN isnan(regr_slope(y, x)) THEN NULL ELSE regr_slope(y, x) END) AS alpha, exp((CASE WHEN isnan(regr_intercept(y, x)) THEN NULL ELSE regr_intercept(y, x) END)) AS scale, regr_count(y, x) AS n_obs
    FROM (SELECT scenario, entity_id, (CASE WHEN (((capital_norm) / NULLIF(labor_norm, 0))) > 0 THEN ln(((capital_norm) / NULLIF(labor_norm, 0))) END) AS x, (CASE WHEN (((product_norm) / NULLIF(labor_norm, 0))) > 0 THEN ln(((product_norm) / NULLIF(labor_norm, 0))) END) AS y FROM norm)
    GROUP BY scenario, entity_id
),
pm AS (
    SELECT m.*, m.product_norm - m.product_trend AS product_gap,
           e.scale * (CASE WHEN isnan(pow(m.capital_norm, e.alpha)) THEN NULL ELSE pow(m.capital_norm, e.alpha) END) * (CASE WHEN isnan(pow(m.labor_norm, 1 - e.alpha)) THEN NULL ELSE pow(m.labor_norm, 1 - e.alpha) END) AS product_model
    FROM m JOIN est e USING (scenario, entity_id)
),
series AS (
    SELECT scenario, entity_id, year, capital_norm, labor_norm, product_norm, labor_capital_intensity, labor_productivity,
           capital_labor_ratio, capital_turnover, product_trend, product_gap, product_model,
           avg(product_model) OVER (PARTITION BY scenario, entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_model_trend,
           product_model - avg(product_model) OVER (PARTITION BY scenario, entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_model_gap,
           ((product_model) / NULLIF(product_norm, 0)) - 1 AS product_model_error
    FROM pm
)
SELECT scenario, entity_id, year, capital_norm, labor_norm, product_norm, labor_capital_intensity, labor_productivity, capital_labor_ratio, capital_turnover, product_trend, product_gap, product_model, product_model_trend, product_model_gap, product_model_error FROM series
