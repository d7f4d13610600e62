SELECT * EXCLUDE (is_strict, ref_collision, service_date)
FROM {day_diffs}
WHERE NOT is_strict AND NOT ref_collision
