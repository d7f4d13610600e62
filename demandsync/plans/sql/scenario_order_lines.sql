SELECT scenario, customer_id, service_date,
       row_number() OVER (
           PARTITION BY scenario, customer_id, service_date ORDER BY first_seq
       )::INT AS pos,
       flight_no, product_id, quantity::DECIMAL(18, 4) AS qty,
       flight_no || ' - ' || product_name || ' (flogmatur)' AS line_text,
       flight_no || ' - Product - ' || product_name || ', Quantity - ' || quantity AS calendar_text,
       coalesce(prices.unit_sales_price, 0)::DECIMAL(18, 4) AS unit_sales_price,
       0::DECIMAL(18, 4) AS unit_cost_price,
       delivery_code = '207058' AS requires_calendar_event
FROM {scenario_totals} LEFT JOIN prices USING (product_id)
WHERE product_id IS NOT NULL
