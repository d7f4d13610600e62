WITH loads AS (
    SELECT date_trunc('hour', std) AS departure_hour, l.customer_id, flight_id,
           sum(demanded)::BIGINT AS load_meals
    FROM {ranked_lines} l JOIN flights USING (flight_id) JOIN departures USING (departure_id)
    WHERE scenario = 'all' AND kept AND reject_reason IS NULL
    GROUP BY ALL
)
SELECT departure_hour, count(*) AS flight_count, count(DISTINCT customer_id) AS customer_count,
       sum(load_meals)::BIGINT AS meals, max(load_meals) AS largest_load
FROM loads
GROUP BY departure_hour
