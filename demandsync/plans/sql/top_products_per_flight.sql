WITH sums AS (
    SELECT customer_id, flight_no, strftime(service_date, '%Y-%m') AS month, product_id,
           sum(qty)::BIGINT AS meals
    FROM {order_lines}
    WHERE product_id <> 207058
    GROUP BY ALL
)
SELECT customer_id, flight_no, month,
       (row_number() OVER (menu ORDER BY meals DESC, product_id))::INT AS place, product_id, meals,
       meals / sum(meals) OVER menu AS share
FROM sums
WINDOW menu AS (PARTITION BY customer_id, flight_no, month)
QUALIFY place <= 3
