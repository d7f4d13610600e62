WITH dates AS (
    SELECT customer_id, service_date, min(departure_date) AS order_date,
           'MealOrder_' || strftime(min(departure_date), '%Y%m%d') AS ref
    FROM {meal_demand}
    GROUP BY ALL
), marked AS (
    SELECT *,
           pos = min(pos) OVER (PARTITION BY customer_id, service_date, flight_no) AS opens_flight
    FROM {order_lines}
)
SELECT customer_id, service_date, order_date, ref, count(*) AS line_count,
       sum(qty)::BIGINT AS total_qty, bool_or(requires_calendar_event) AS needs_calendar_event,
       string_agg(flight_no, ', ' ORDER BY pos) FILTER (opens_flight) AS flights,
       service_date < max(service_date) OVER (PARTITION BY customer_id, ref) AS ref_collision
FROM marked JOIN dates USING (customer_id, service_date)
GROUP BY customer_id, service_date, order_date, ref
