-- The lines of each flight's current booking under three scenarios: among all bookings, among those
-- made in time for the order, and among those made before the stored totals were first loaded.
WITH current_bookings AS (
    SELECT 'all' AS scenario, flight_id, max(booking_id) AS booking_id
    FROM bookings
    GROUP BY flight_id
    UNION ALL
    SELECT 'on_time', flight_id, max(booking_id)
    FROM bookings JOIN flights USING (flight_id)
    WHERE booked_at < flight_date - INTERVAL 3 DAY
    GROUP BY flight_id
    UNION ALL
    SELECT 'first_load', flight_id, max(booking_id)
    FROM bookings
    WHERE booked_at < TIMESTAMP '2024-10-20'
    GROUP BY flight_id
)
SELECT c.scenario, f.customer_id, f.flight_date AS service_date, f.flight_id, c.booking_id,
       d.flight_no, d.std::DATE AS departure_date, m.meal_type_id, m.meal_name, m.delivery_code,
       l.order_type, l.channel, l.quantity,
       (SELECT coalesce(max(coalesce(e.n_extra, 0)), 0)
        FROM extra_orders e
        WHERE e.flight_id = f.flight_id AND e.meal_type_id = m.meal_type_id) AS n_extra
FROM flights f
JOIN flight_numbers n ON n.flight_nr_id = f.flight_nr_id
JOIN departures d ON d.departure_id = f.departure_id
JOIN current_bookings c ON c.flight_id = f.flight_id
JOIN {channel_lines} l ON l.booking_id = c.booking_id
JOIN meal_types m ON m.meal_type_id = l.meal_type_id
WHERE f.flight_date IS NOT NULL
