SELECT flight_id, max(booking_id) AS booking_id, last(booked_at ORDER BY booking_id) AS booked_at,
       count(*) AS versions, min(booked_at) AS first_booked_at
FROM bookings
WHERE flight_id IS NOT NULL
GROUP BY flight_id
