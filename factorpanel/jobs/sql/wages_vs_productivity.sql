WITH vp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM value_productivity WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
wg_clean AS (SELECT * FROM (SELECT DISTINCT * FROM wages WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
wv AS (
    SELECT v.entity_id, v.year, v.value_product_per_worker_index, w.real_wages_index,
           (round((((100.0 * (w.real_wages_index - v.value_product_per_worker_index)) / NULLIF(v.value_product_per_worker_index, 0))) * 10) / 10 + 0.0) AS real_wages_deviation_from_productivity_pct,
           w.business_annals_note
    FROM vp_clean v JOIN wg_clean w USING (entity_id, year)
)
SELECT * FROM wv
