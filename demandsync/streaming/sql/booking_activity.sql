SELECT time_bucket(INTERVAL 15 MINUTE, booked_at) AS window_start, count(*) AS booking_count,
       count(DISTINCT flight_id) AS flight_count,
       count(*) FILTER (flight_date - booked_at::DATE = 4) AS in_horizon,
       count(*) FILTER (flight_date - booked_at::DATE < 4) AS too_late
FROM bookings LEFT JOIN flights USING (flight_id)
WHERE booked_at IS NOT NULL
GROUP BY ALL
