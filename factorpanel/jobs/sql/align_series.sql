SELECT e.entity_id, e.year, e.employment_thousands AS labor, c.annual_increase_1880usd_musd AS capital, o.manufacturing_output_index AS product
FROM employment e JOIN capital_additions c ON c.entity_id = e.entity_id AND c.year = e.year
JOIN output_index o ON o.entity_id = e.entity_id AND o.year = e.year
