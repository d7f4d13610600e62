SELECT departure_date, product_id, coalesce(product_name, '') AS product_name,
       sum(if(channel = 'Sola', quantity, 0))::BIGINT AS sola,
       sum(if(channel = 'Prepaid', quantity, 0))::BIGINT AS prepaid,
       sum(if(channel = 'Crew', quantity, 0))::BIGINT AS crew,
       sum(if(channel = 'Ekstra', quantity, 0))::BIGINT AS ekstra,
       sum(quantity)::BIGINT AS total, count(DISTINCT (customer_id, flight_no)) AS flight_count,
       count(DISTINCT customer_id) AS customer_count
FROM {meal_demand} JOIN {catalog_products} ON is_first AND product_id::VARCHAR = delivery_code
GROUP BY ALL
