WITH valid AS (
    SELECT scenario, customer_id, service_date, departure_date,
           coalesce(flight_no, '') AS flight_no, channel, coalesce(meal_name, '') AS meal_name,
           demanded AS quantity, delivery_code
    FROM {ranked_lines}
    WHERE kept AND reject_reason IS NULL
)
SELECT scenario, customer_id, service_date,
       row_number() OVER (
           PARTITION BY scenario, customer_id, service_date
           ORDER BY departure_date, flight_no, channel DESC, meal_name, delivery_code, quantity
       )::INT AS seq,
       departure_date, flight_no, channel, meal_name, quantity, delivery_code
FROM valid
