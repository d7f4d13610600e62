WITH crewed AS (
    SELECT *,
           NOT bool_or(delivery_code = '207058') OVER (PARTITION BY customer_id, service_date)
               AS whole_day
    FROM {meal_demand}
)
SELECT customer_id, service_date, flight_no,
       coalesce(sum(quantity) FILTER (channel <> 'Crew'), 0)::BIGINT AS passenger_meals,
       coalesce(sum(quantity) FILTER (channel = 'Crew'), 0)::BIGINT AS other_crew_meals, whole_day
FROM crewed
GROUP BY ALL
HAVING NOT bool_or(delivery_code = '207058')
