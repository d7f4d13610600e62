WITH requests AS (
    SELECT flight_id, meal_type_id, sum(n_extra)::BIGINT AS requested, max(n_extra) AS largest
    FROM extra_orders
    WHERE flight_id IS NOT NULL AND meal_type_id IS NOT NULL AND n_extra > 0
    GROUP BY ALL
), booked AS (
    SELECT flight_id, meal_type_id, bool_or(channel = 'Sola') AS sold,
           bool_or(channel = 'Sola' AND kept AND reject_reason IS NULL) AS used
    FROM {ranked_lines}
    WHERE scenario = 'all'
    GROUP BY ALL
)
SELECT flight_id, meal_type_id, requested, if(used, largest, 0)::BIGINT AS applied,
       requested - applied AS lost,
       CASE WHEN sold IS NULL THEN 'no_line' WHEN NOT sold THEN 'no_sola_line'
            WHEN NOT used THEN 'line_not_used' ELSE 'several_top_ups' END AS reason
FROM requests LEFT JOIN booked USING (flight_id, meal_type_id)
WHERE lost > 0
