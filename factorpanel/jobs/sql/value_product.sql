WITH out_clean AS (SELECT * FROM (SELECT DISTINCT * FROM output_index WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
pr_clean AS (SELECT * FROM (SELECT DISTINCT * FROM price_indexes WHERE year IS NOT NULL) QUALIFY count(*) OVER (PARTITION BY entity_id, year) = 1),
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
)
SELECT * FROM vpt
