SELECT entity_id, year, employment_thousands AS labor FROM employment
