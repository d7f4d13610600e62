SELECT scenario, customer_id, service_date, flight_no, delivery_code, p.product_id,
       coalesce(p.product_name, '') AS product_name, min(seq) AS first_seq,
       arg_min(departure_date, seq) AS departure_date, sum(quantity)::BIGINT AS quantity
FROM {scenario_demand} d
LEFT JOIN {catalog_products} p ON p.is_first AND p.product_id::VARCHAR = d.delivery_code
GROUP BY ALL
