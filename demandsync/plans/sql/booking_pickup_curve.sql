WITH known AS (
    SELECT customer_id, flight_id, days_before::INT AS days_before,
           arg_max(meals, booking_id) FILTER (booked_at::DATE <= flight_date - days_before::INT)
               AS meals_by_then,
           arg_max(meals, booking_id) AS meals_at_last
    FROM flights LEFT JOIN {booking_sizes} USING (flight_id), range(31) AS days (days_before)
    WHERE flight_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, days_before, count(*) AS flight_count, count(meals_by_then) AS booked_flights,
       coalesce(sum(meals_by_then), 0)::BIGINT AS known_meals,
       coalesce(sum(meals_at_last), 0)::BIGINT AS final_meals,
       known_meals / nullif(final_meals, 0) AS known_share
FROM known
GROUP BY customer_id, days_before
