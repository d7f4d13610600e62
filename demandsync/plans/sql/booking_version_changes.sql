WITH sums AS (
    SELECT booking_id, meal_type_id, channel, sum(coalesce(quantity, 0))::BIGINT AS quantity
    FROM {channel_lines}
    WHERE meal_type_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT flight_id, replaced_by AS booking_id, booking_id AS previous_booking_id
    FROM {booking_history}
    WHERE NOT is_current
), old_side AS (
    SELECT steps.*, meal_type_id, channel, quantity AS old_quantity
    FROM steps JOIN sums ON sums.booking_id = steps.previous_booking_id
), new_side AS (
    SELECT steps.*, meal_type_id, channel, quantity AS new_quantity
    FROM steps JOIN sums USING (booking_id)
)
SELECT booking_id, meal_type_id, channel, flight_id, previous_booking_id,
       CASE WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_quantity, new_quantity
FROM old_side
FULL JOIN new_side USING (booking_id, meal_type_id, channel, flight_id, previous_booking_id)
WHERE old_quantity IS DISTINCT FROM new_quantity
