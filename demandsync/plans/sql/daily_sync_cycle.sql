WITH days AS (
    SELECT DISTINCT customer_id, flight_date AS service_date
    FROM flights
    WHERE flight_date = DATE '2024-10-20' + 4
), sized AS (
    SELECT customer_id, service_date, count(seq) AS demand_rows,
           coalesce(sum(quantity), 0)::BIGINT AS meals
    FROM days LEFT JOIN {meal_demand} USING (customer_id, service_date)
    GROUP BY ALL
)
SELECT s.*, coalesce(a.line_count, 0) AS line_count,
       coalesce(a.action, if(demand_rows = 0, 'no_demand', 'no_lines')) AS outcome,
       a.ref, a.order_id,
       CASE WHEN r.resource_id IS NOT NULL THEN 2 WHEN a.action IN ('create', 'patch') THEN 1
            ELSE 0 END AS requests
FROM sized s
LEFT JOIN (FROM {day_actions} WHERE NOT is_strict) a USING (customer_id, service_date)
LEFT JOIN {day_readbacks} r USING (customer_id, service_date)
