SELECT entity_id, year, (round((((100.0 * price_mfg_index) / NULLIF(price_all_commodities_index, 0))) * 10) / 10 + 0.0) AS price_ratio_r1 FROM price_indexes
