WITH cur AS (SELECT series_code, source, entity_id, year, value, revised_at
    FROM (SELECT DISTINCT series_code, source, entity_id, year, value, revised_at FROM observations WHERE year IS NOT NULL AND series_code IN ('HK1001', 'HL1001', 'HP1001'))
    QUALIFY revised_at = max(revised_at) OVER (PARTITION BY series_code, entity_id, year)
        AND count(*) OVER (PARTITION BY series_code, entity_id, year, revised_at) = 1),
inputs AS (
    SELECT k.entity_id, k.year, k.value AS capital, l.value AS labor, p.value AS product
    FROM cur k
    JOIN cur l ON l.entity_id = k.entity_id AND l.year = k.year AND l.series_code = 'HL1001'
    JOIN cur p ON p.entity_id = k.entity_id AND p.year = k.year AND p.series_code = 'HP1001'
    WHERE k.series_code = 'HK1001'
),
base AS (
    SELECT entity_id, capital AS b_capital, labor AS b_labor, product AS b_product FROM inputs WHERE year = 1899
),
norm AS (
    SELECT i.*, ((100.0 * i.capital) / NULLIF(b.b_capital, 0)) AS capital_norm,
           ((100.0 * i.labor) / NULLIF(b.b_labor, 0)) AS labor_norm,
           ((100.0 * i.product) / NULLIF(b.b_product, 0)) AS product_norm
    FROM inputs i JOIN base b USING (entity_id)
),
m AS (
    SELECT *, ((capital_norm) / NULLIF(labor_norm, 0)) AS labor_capital_intensity,
           ((product_norm) / NULLIF(labor_norm, 0)) AS labor_productivity,
           ((labor_norm) / NULLIF(capital_norm, 0)) AS capital_labor_ratio,
           ((product_norm) / NULLIF(capital_norm, 0)) AS capital_turnover,
           avg(product_norm) OVER (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_trend
    FROM norm
),
est AS (
    SELECT entity_id, (CASE WHEN isnan(regr_slope(y, x)) THEN NULL ELSE regr_slope(y, x) END) AS alpha, exp((CASE WHEN isnan(regr_intercept(y, x)) THEN NULL ELSE regr_intercept(y, x) END)) AS scale, regr_count(y, x) AS n_obs
    FROM (SELECT entity_id, (CASE WHEN (((capital_norm) / NULLIF(labor_norm, 0))) > 0 THEN ln(((capital_norm) / NULLIF(labor_norm, 0))) END) AS x, (CASE WHEN (((product_norm) / NULLIF(labor_norm, 0))) > 0 THEN ln(((product_norm) / NULLIF(labor_norm, 0))) END) AS y FROM norm)
    GROUP BY entity_id
),
pm AS (
    SELECT m.*, m.product_norm - m.product_trend AS product_gap,
           e.scale * (CASE WHEN isnan(pow(m.capital_norm, e.alpha)) THEN NULL ELSE pow(m.capital_norm, e.alpha) END) * (CASE WHEN isnan(pow(m.labor_norm, 1 - e.alpha)) THEN NULL ELSE pow(m.labor_norm, 1 - e.alpha) END) AS product_model
    FROM m JOIN est e USING (entity_id)
),
series AS (
    SELECT entity_id, year, capital_norm, labor_norm, product_norm, labor_capital_intensity, labor_productivity,
           capital_labor_ratio, capital_turnover, product_trend, product_gap, product_model,
           avg(product_model) OVER (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_model_trend,
           product_model - avg(product_model) OVER (PARTITION BY entity_id ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_model_gap,
           ((product_model) / NULLIF(product_norm, 0)) - 1 AS product_model_error
    FROM pm
)
SELECT n.entity_id, n.year, n.capital_norm, n.labor_norm, n.product_norm, e.alpha, e.scale FROM norm n JOIN est e USING (entity_id)
