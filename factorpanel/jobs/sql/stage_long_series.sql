SELECT entity_id, year, series_code, value FROM observations
