SELECT max(flight_id) FILTER (kept) AS kept_flight_id,
       max(meal_type_id) FILTER (kept) AS kept_meal_type_id,
       channel, customer_id, service_date, flight_no, delivery_code,
       max(quantity) FILTER (kept) AS kept_quantity,
       count(*) FILTER (NOT kept) AS dropped_lines,
       coalesce(sum(quantity) FILTER (NOT kept AND quantity > 0), 0)::BIGINT AS dropped_meals
FROM {ranked_lines}
WHERE scenario = 'all'
GROUP BY channel, customer_id, service_date, flight_no, delivery_code
HAVING count(*) > 1
