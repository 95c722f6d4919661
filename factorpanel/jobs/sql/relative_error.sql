WITH vp_clean AS (SELECT * FROM (SELECT DISTINCT * FROM value_productivity WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
wg_clean AS (SELECT * FROM (SELECT DISTINCT * FROM wages WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
pj AS (SELECT v.entity_id, v.year, w.value_product_per_worker_index AS wv, v.value_product_per_worker_index AS vv FROM wg_clean w JOIN vp_clean v USING (entity_id, year))
SELECT entity_id, year, ((wv) / NULLIF(vv, 0)) - 1 AS printing_error FROM pj
