WITH days AS (
    SELECT customer_id, flight_no, service_date, sum(quantity)::BIGINT AS meals
    FROM {meal_demand}
    WHERE flight_no <> ''
    GROUP BY ALL
), compared AS (
    SELECT *, (count(*) OVER recent)::INT AS history_days,
           median(meals::DOUBLE) OVER recent AS usual_meals
    FROM days
    WINDOW recent AS (
        PARTITION BY customer_id, flight_no ORDER BY service_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, if(meals > usual_meals, 'high', 'low') AS direction
FROM compared
WHERE history_days >= 4 AND abs(meals - usual_meals) >= 10
  AND (meals > 2 * usual_meals OR meals < usual_meals / 2)
