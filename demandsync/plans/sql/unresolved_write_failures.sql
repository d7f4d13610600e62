WITH calls AS (
    SELECT *, bool_or(ok) OVER (PARTITION BY customer_id, ref) AS ever_succeeded,
           bool_or(ok) OVER (
               PARTITION BY customer_id, ref ORDER BY received_at DESC, response_id DESC
           ) AS resolved
    FROM {write_calls}
)
SELECT customer_id, ref, count(*) AS failures, min(received_at) AS first_failed_at,
       max(received_at) AS last_failed_at,
       last(method ORDER BY received_at, response_id) AS last_method,
       last(status ORDER BY received_at, response_id) AS last_status, ever_succeeded
FROM calls
WHERE NOT resolved
GROUP BY ALL
