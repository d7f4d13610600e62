-- Works each day's flight number out afresh at every cycle that follows one of its bookings.
WITH versions AS (
    SELECT f.customer_id, f.flight_date AS service_date, coalesce(d.flight_no, '') AS number,
           d.flight_no, d.std, flight_id, b.booking_id, b.booked_at
    FROM flights f
    SEMI JOIN flight_numbers USING (flight_nr_id)
    JOIN departures d USING (departure_id)
    JOIN bookings b USING (flight_id)
    WHERE f.flight_date IS NOT NULL AND b.booked_at IS NOT NULL
), cycles AS (
    SELECT *, lead(tick) OVER (PARTITION BY customer_id, service_date, number ORDER BY tick) AS next
    FROM (
        SELECT DISTINCT customer_id, service_date, number,
               time_bucket(INTERVAL 15 MINUTE, booked_at) + INTERVAL 15 MINUTE AS tick
        FROM versions
    )
), seen AS (
    SELECT c.*, v.flight_no, v.std, v.flight_id, max(v.booking_id) AS booking_id
    FROM cycles c JOIN versions v USING (customer_id, service_date, number)
    WHERE v.booked_at < c.tick
    GROUP BY ALL
), top_ups AS (
    SELECT flight_id, meal_type_id, max(coalesce(n_extra, 0)) AS n_extra
    FROM extra_orders
    GROUP BY ALL
), kept AS (
    SELECT *, quantity::BIGINT + if(channel = 'Sola', coalesce(n_extra, 0), 0) AS demanded
    FROM seen
    JOIN {channel_lines} USING (booking_id)
    JOIN meal_types USING (meal_type_id)
    LEFT JOIN top_ups USING (flight_id, meal_type_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, service_date, flight_no, tick, delivery_code, channel
        ORDER BY order_type NULLS FIRST, flight_id, meal_type_id, quantity DESC NULLS LAST
    ) = 1
), lines AS (
    SELECT customer_id, service_date, number, p.product_id, tick, next, sum(demanded) AS qty
    FROM kept JOIN {catalog_products} p ON p.is_first AND p.product_id::VARCHAR = delivery_code
    WHERE demanded > 0 AND std IS NOT NULL
    GROUP BY ALL
), opened AS (
    SELECT *, if(lag(next) OVER line = tick AND lag(qty) OVER line = qty, NULL, tick) AS opens
    FROM lines
    WINDOW line AS (PARTITION BY customer_id, service_date, number, product_id ORDER BY tick)
), runs AS (
    SELECT *, max(opens) OVER (
        PARTITION BY customer_id, service_date, number, product_id ORDER BY tick
    ) AS valid_from
    FROM opened
), periods AS (
    SELECT customer_id, service_date, number AS flight_no, product_id, valid_from,
           last(next ORDER BY tick) AS valid_to, qty::DECIMAL(18, 4) AS qty
    FROM runs
    GROUP BY ALL
)
SELECT *, valid_from < service_date - 3 AND coalesce(valid_to > service_date - 4, true) AS in_horizon
FROM periods
