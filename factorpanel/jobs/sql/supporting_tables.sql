SELECT * FROM value_productivity
