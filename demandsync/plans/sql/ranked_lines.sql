-- Booking lines with their rank in the one-line-per-channel rule and their demand, were they kept.
SELECT *,
       row_number() OVER (
           PARTITION BY scenario, customer_id, service_date, flight_no, delivery_code, channel
           ORDER BY order_type NULLS FIRST, flight_id, meal_type_id, quantity DESC NULLS LAST
       ) = 1 AS kept,
       quantity::BIGINT + if(channel = 'Sola', n_extra, 0) AS demanded,
       CASE WHEN departure_date IS NULL THEN 'null_date'
            WHEN quantity IS NULL THEN 'null_quantity'
            WHEN (delivery_code IN (FROM {usable_codes})) IS NOT TRUE THEN 'blank_code'
            WHEN demanded <= 0 THEN 'not_positive' END AS reject_reason
FROM {scenario_lines}
