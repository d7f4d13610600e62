SELECT flight_id, meal_type_id, channel, customer_id, service_date, departure_date,
       coalesce(flight_no, '') AS flight_no, coalesce(meal_name, '') AS meal_name,
       coalesce(delivery_code, '') AS delivery_code, demanded AS quantity, reject_reason
FROM {ranked_lines} l
WHERE scenario = 'all' AND kept AND reject_reason IS NOT NULL AND (l.quantity > 0 OR n_extra > 0)
