WITH report AS (
    SELECT customer_id, service_date, 'meal' AS row_kind, flight_no, meal_name, quantity, seq
    FROM {meal_demand}
    UNION ALL
    SELECT customer_id, service_date, 'total', NULL, NULL, sum(quantity)::BIGINT, NULL
    FROM {meal_demand}
    GROUP BY customer_id, service_date
)
SELECT customer_id, service_date,
       row_number() OVER (
           PARTITION BY customer_id, service_date ORDER BY row_kind, flight_no, seq
       )::INT AS line_no,
       row_kind, flight_no, meal_name, quantity
FROM report
