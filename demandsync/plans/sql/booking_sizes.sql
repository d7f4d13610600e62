SELECT b.*, count(l.booking_id) AS line_count,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS meals
FROM bookings b LEFT JOIN booking_lines l USING (booking_id)
WHERE flight_id IS NOT NULL
GROUP BY ALL
