SELECT meal_type_id, meal_name, delivery_code,
       CASE WHEN (delivery_code IN (FROM {usable_codes})) IS NOT TRUE THEN 'blank_code'
            WHEN c.product_id IS NULL THEN 'no_product'
            WHEN p.product_id IS NULL THEN 'no_price'
            ELSE 'ok' END AS status,
       product_name, unit_sales_price AS list_price, booked_meals
FROM {booked_meal_types}
LEFT JOIN {catalog_products} c ON c.is_first AND c.product_id::VARCHAR = delivery_code
LEFT JOIN prices p ON p.product_id = c.product_id
