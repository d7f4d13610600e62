SELECT customer_id, service_date, flight_no, delivery_code,
       coalesce(sum(quantity) FILTER (scenario = 'on_time'), 0)::BIGINT AS cutoff_quantity,
       coalesce(sum(quantity) FILTER (scenario = 'all'), 0)::BIGINT AS final_quantity,
       CASE WHEN cutoff_quantity = 0 THEN 'added' WHEN final_quantity = 0 THEN 'removed'
            WHEN final_quantity > cutoff_quantity THEN 'raised' ELSE 'lowered' END AS change
FROM {scenario_demand}
GROUP BY customer_id, service_date, flight_no, delivery_code
HAVING cutoff_quantity <> final_quantity
