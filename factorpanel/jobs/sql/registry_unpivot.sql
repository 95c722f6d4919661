WITH vals AS (
    SELECT 'capital_components' AS table_name, 'buildings_value_musd' AS column_name, entity_id, year, buildings_value_musd AS value FROM capital_components
    UNION ALL
    SELECT 'capital_components' AS table_name, 'buildings_pct_total_capital' AS column_name, entity_id, year, buildings_pct_total_capital AS value FROM capital_components
    UNION ALL
    SELECT 'capital_components' AS table_name, 'machinery_value_musd' AS column_name, entity_id, year, machinery_value_musd AS value FROM capital_components
    UNION ALL
    SELECT 'capital_components' AS table_name, 'machinery_pct_total_capital' AS column_name, entity_id, year, machinery_pct_total_capital AS value FROM capital_components
    UNION ALL
    SELECT 'capital_components' AS table_name, 'specified_capital_goods_value_musd' AS column_name, entity_id, year, specified_capital_goods_value_musd AS value FROM capital_components
    UNION ALL
    SELECT 'capital_additions' AS table_name, 'annual_increase_cost_price_musd' AS column_name, entity_id, year, annual_increase_cost_price_musd AS value FROM capital_additions
    UNION ALL
    SELECT 'capital_additions' AS table_name, 'cost_index_1880eq100' AS column_name, entity_id, year, cost_index_1880eq100 AS value FROM capital_additions
    UNION ALL
    SELECT 'capital_additions' AS table_name, 'annual_increase_1880usd_musd' AS column_name, entity_id, year, annual_increase_1880usd_musd AS value FROM capital_additions
    UNION ALL
    SELECT 'employment' AS table_name, 'employment_thousands' AS column_name, entity_id, year, employment_thousands AS value FROM employment
    UNION ALL
    SELECT 'output_index' AS table_name, 'manufacturing_output_index' AS column_name, entity_id, year, manufacturing_output_index AS value FROM output_index
    UNION ALL
    SELECT 'price_indexes' AS table_name, 'price_mfg_index' AS column_name, entity_id, year, price_mfg_index AS value FROM price_indexes
    UNION ALL
    SELECT 'price_indexes' AS table_name, 'price_all_commodities_index' AS column_name, entity_id, year, price_all_commodities_index AS value FROM price_indexes
    UNION ALL
    SELECT 'value_productivity' AS table_name, 'value_product_per_worker_index' AS column_name, entity_id, year, value_product_per_worker_index AS value FROM value_productivity
    UNION ALL
    SELECT 'wages' AS table_name, 'real_wages_index' AS column_name, entity_id, year, real_wages_index AS value FROM wages
    UNION ALL
    SELECT 'wages' AS table_name, 'value_product_per_worker_index' AS column_name, entity_id, year, value_product_per_worker_index AS value FROM wages
)
SELECT r.series_id, v.table_name, v.column_name, v.entity_id, v.year, v.value, r.raw, r.description
FROM vals v JOIN series_registry r ON r.table_name = v.table_name AND r.column_name = v.column_name
WHERE r.raw AND r.unit <> 'text'
