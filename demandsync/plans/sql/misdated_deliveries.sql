WITH orders AS (
    SELECT customer_id, service_date, ref, order_date,
           if(state = 'live' AND delivery_date IS NOT NULL, delivery_date, order_date)
               AS delivery_date
    FROM {day_lookups}
    WHERE NOT is_strict AND NOT ref_collision
)
SELECT orders.*, sum(quantity)::BIGINT AS meals,
       sum(if(delivery_date < departure_date, quantity, 0))::BIGINT AS early_meals,
       sum(if(delivery_date > departure_date, quantity, 0))::BIGINT AS late_meals
FROM orders JOIN {meal_demand} USING (customer_id, service_date)
WHERE delivery_code IN (SELECT product_id::VARCHAR FROM {catalog_products})
GROUP BY ALL
HAVING early_meals + late_meals > 0
