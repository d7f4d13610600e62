SELECT booking_id, flight_id, (row_number() OVER versions)::INT AS version_no, booked_at,
       lead(booking_id) OVER versions AS replaced_by, lead(booked_at) OVER versions AS replaced_at,
       replaced_by IS NULL AS is_current,
       coalesce(max(booked_at) OVER versions > booked_at, false) AS out_of_order,
       line_count, meals, meals - lag(meals) OVER versions AS meal_change
FROM {booking_sizes}
WINDOW versions AS (PARTITION BY flight_id ORDER BY booking_id)
