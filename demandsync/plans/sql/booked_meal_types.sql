SELECT m.*, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS booked_meals
FROM meal_types m LEFT JOIN {current_booking_lines} USING (meal_type_id)
GROUP BY ALL
