SELECT entity_id, year, buildings_value_musd + machinery_value_musd AS capital_total_musd FROM capital_components
