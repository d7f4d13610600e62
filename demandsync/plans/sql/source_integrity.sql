WITH checked AS (
    SELECT 'flights.flight_nr_id' AS reference, flight_nr_id AS id,
           flight_nr_id IN (SELECT flight_nr_id FROM flight_numbers) AS known
    FROM flights
    UNION ALL
    SELECT 'flights.departure_id', departure_id,
           departure_id IN (SELECT departure_id FROM departures)
    FROM flights
    UNION ALL
    SELECT 'bookings.flight_id', flight_id, flight_id IN (SELECT flight_id FROM flights)
    FROM bookings
    UNION ALL
    SELECT 'extra_orders.flight_id', flight_id, flight_id IN (SELECT flight_id FROM flights)
    FROM extra_orders
    UNION ALL
    SELECT 'booking_lines.booking_id', booking_id, booking_id IN (SELECT booking_id FROM bookings)
    FROM booking_lines
    UNION ALL
    SELECT 'booking_lines.meal_type_id', meal_type_id,
           meal_type_id IN (SELECT meal_type_id FROM meal_types)
    FROM booking_lines
    UNION ALL
    SELECT 'extra_orders.meal_type_id', meal_type_id,
           meal_type_id IN (SELECT meal_type_id FROM meal_types)
    FROM extra_orders
), names (reference) AS (
    VALUES ('flights.flight_nr_id'), ('flights.departure_id'), ('bookings.flight_id'),
           ('extra_orders.flight_id'), ('booking_lines.booking_id'),
           ('booking_lines.meal_type_id'), ('extra_orders.meal_type_id')
)
SELECT reference, count(checked.reference) AS row_count,
       count(checked.reference) FILTER (id IS NULL) AS null_rows,
       count(id) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT known) AS orphan_keys
FROM names LEFT JOIN checked USING (reference)
GROUP BY reference
