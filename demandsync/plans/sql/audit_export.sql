WITH exported AS (
    SELECT 'demand' AS kind, service_date, customer_id, quantity, meal_name AS text
    FROM {meal_demand}
    UNION ALL
    SELECT 'lines', service_date, customer_id, qty::BIGINT, line_text
    FROM {order_lines}
)
SELECT kind, service_date, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS total_quantity, sum(length(text))::BIGINT AS text_chars
FROM exported
GROUP BY kind, service_date
