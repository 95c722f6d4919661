SELECT entity_id, year, buildings_value_musd, buildings_pct_total_capital, machinery_value_musd, machinery_pct_total_capital,
       specified_capital_goods_value_musd,
       buildings_value_musd + machinery_value_musd AS capital_total_musd
FROM capital_components
