SELECT * FROM {meal_demand} WHERE service_date = DATE '2024-10-20' + 4
