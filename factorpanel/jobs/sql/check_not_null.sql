SELECT * FROM capital_additions WHERE year IS NULL
