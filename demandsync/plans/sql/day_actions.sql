WITH counted AS (
    SELECT o.*, count(*) FILTER (d.is_new) AS new_lines,
           count(*) FILTER (d.qty_changed) AS changed_lines,
           count(*) FILTER (d.needs_resource) AS resource_lines
    FROM {day_lookups} o LEFT JOIN {day_diffs} d USING (is_strict, customer_id, service_date)
    GROUP BY ALL
)
SELECT * REPLACE (if(state = 'live', order_id, NULL) AS order_id),
       CASE WHEN state <> 'live' THEN 'create'
            WHEN new_lines + changed_lines + resource_lines = 0 THEN 'noop'
            WHEN delivery_date IS NULL THEN 'blocked'
            ELSE 'patch' END AS action
FROM counted
