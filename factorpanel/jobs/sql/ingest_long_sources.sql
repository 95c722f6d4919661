SELECT source, series_code, entity_id, year, value, revised_at FROM observations WHERE source IN ('hist', 'census')
