SELECT entity_id, year, CAST(round_even(cost_index_1880eq100, 0) AS INTEGER) AS cost_index_whole FROM capital_additions
