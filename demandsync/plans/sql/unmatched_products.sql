SELECT customer_id, service_date, flight_no, delivery_code, departure_date, quantity
FROM {scenario_totals}
WHERE scenario = 'all' AND product_id IS NULL
