WITH stored AS (
    SELECT 'flights' AS table_name, to_json(t) AS content FROM flights t
    UNION ALL SELECT 'flight_numbers', to_json(t) FROM flight_numbers t
    UNION ALL SELECT 'departures', to_json(t) FROM departures t
    UNION ALL SELECT 'bookings', to_json(t) FROM bookings t
    UNION ALL SELECT 'booking_lines', to_json(t) FROM booking_lines t
    UNION ALL SELECT 'meal_types', to_json(t) FROM meal_types t
    UNION ALL SELECT 'extra_orders', to_json(t) FROM extra_orders t
)
SELECT table_name, column_name, count(content) AS row_count,
       count(content) FILTER ((content ->> column_name) IS NULL) AS null_count,
       count(content) - count(DISTINCT content) AS repeated_rows
FROM information_schema.columns LEFT JOIN stored USING (table_name)
WHERE table_name IN ('flights', 'flight_numbers', 'departures', 'bookings', 'booking_lines',
                     'meal_types', 'extra_orders')
GROUP BY table_name, column_name
