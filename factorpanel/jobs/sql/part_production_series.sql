WITH per_line AS (
    SELECT l.l_partkey AS entity, CAST(year(l.l_shipdate) AS INTEGER) AS year,
           CAST(round(l.l_extendedprice * 100) AS BIGINT) AS cents, l.l_quantity
    FROM lineitem l
    WHERE l.l_shipdate IS NOT NULL AND l.l_partkey IS NOT NULL
),
inputs AS (
    SELECT entity, year, CAST(sum(cents) AS DOUBLE) AS capital, sum(l_quantity) AS labor, CAST(count(*) AS DOUBLE) AS product
    FROM per_line GROUP BY entity, year
),
base AS (
    SELECT entity, capital AS b_capital, labor AS b_labor, product AS b_product FROM inputs WHERE year = 1995
),
norm AS (
    SELECT i.*, ((100.0 * i.capital) / NULLIF(b.b_capital, 0)) AS capital_norm,
           ((100.0 * i.labor) / NULLIF(b.b_labor, 0)) AS labor_norm,
           ((100.0 * i.product) / NULLIF(b.b_product, 0)) AS product_norm
    FROM inputs i JOIN base b USING (entity)
),
m AS (
    SELECT *, ((capital_norm) / NULLIF(labor_norm, 0)) AS labor_capital_intensity,
           ((product_norm) / NULLIF(labor_norm, 0)) AS labor_productivity,
           ((labor_norm) / NULLIF(capital_norm, 0)) AS capital_labor_ratio,
           ((product_norm) / NULLIF(capital_norm, 0)) AS capital_turnover,
           avg(product_norm) OVER (PARTITION BY entity ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_trend
    FROM norm
),
est AS (
    SELECT entity, (CASE WHEN isnan(regr_slope(y, x)) THEN NULL ELSE regr_slope(y, x) END) AS alpha, exp((CASE WHEN isnan(regr_intercept(y, x)) THEN NULL ELSE regr_intercept(y, x) END)) AS scale, regr_count(y, x) AS n_obs
    FROM (SELECT entity, (CASE WHEN (((capital_norm) / NULLIF(labor_norm, 0))) > 0 THEN ln(((capital_norm) / NULLIF(labor_norm, 0))) END) AS x, (CASE WHEN (((product_norm) / NULLIF(labor_norm, 0))) > 0 THEN ln(((product_norm) / NULLIF(labor_norm, 0))) END) AS y FROM norm)
    GROUP BY entity
),
pm AS (
    SELECT m.*, m.product_norm - m.product_trend AS product_gap,
           e.scale * (CASE WHEN isnan(pow(m.capital_norm, e.alpha)) THEN NULL ELSE pow(m.capital_norm, e.alpha) END) * (CASE WHEN isnan(pow(m.labor_norm, 1 - e.alpha)) THEN NULL ELSE pow(m.labor_norm, 1 - e.alpha) END) AS product_model
    FROM m JOIN est e USING (entity)
),
series AS (
    SELECT entity, year, capital_norm, labor_norm, product_norm, labor_capital_intensity, labor_productivity,
           capital_labor_ratio, capital_turnover, product_trend, product_gap, product_model,
           avg(product_model) OVER (PARTITION BY entity ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_model_trend,
           product_model - avg(product_model) OVER (PARTITION BY entity ORDER BY year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS product_model_gap,
           ((product_model) / NULLIF(product_norm, 0)) - 1 AS product_model_error
    FROM pm
)
SELECT entity, year, capital_norm, labor_norm, product_norm, labor_capital_intensity, labor_productivity, capital_labor_ratio, capital_turnover, product_trend, product_gap, product_model, product_model_trend, product_model_gap, product_model_error FROM series
