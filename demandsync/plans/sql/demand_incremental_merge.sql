SELECT customer_id, service_date, flight_no, delivery_code,
       (sum(quantity) FILTER (scenario = 'first_load'))::BIGINT AS old_quantity,
       (sum(quantity) FILTER (scenario = 'all'))::BIGINT AS new_quantity,
       CASE WHEN old_quantity IS NULL THEN 'inserted' WHEN new_quantity IS NULL THEN 'deleted'
            WHEN old_quantity <> new_quantity THEN 'updated' ELSE 'unchanged' END AS change
FROM {scenario_demand}
WHERE scenario IN ('first_load', 'all')
GROUP BY customer_id, service_date, flight_no, delivery_code
