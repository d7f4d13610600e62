WITH answers AS (
    SELECT c.received_at, c.ok, o.request_id
    FROM {write_calls} c
    JOIN response_digests USING (response_id)
    JOIN outbox_log o USING (customer_id, ref, method, body_digest)
    WHERE o.emitted_at <= c.received_at
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY o.emitted_at DESC, o.request_id DESC
    ) = 1
), tried AS (
    SELECT request_id, customer_id, ref, method, emitted_at, count(received_at) AS attempts,
           min(received_at) AS first_attempt_at, min(received_at) FILTER (ok) AS accepted_at
    FROM outbox_log LEFT JOIN answers USING (request_id)
    GROUP BY ALL
)
SELECT *, (epoch_us(accepted_at) - epoch_us(emitted_at)) // 1000000 AS lag_seconds,
       CASE WHEN accepted_at IS NOT NULL THEN 'accepted' WHEN attempts = 0 THEN 'never_attempted'
            ELSE 'failed' END AS state,
       row_number() OVER (
           PARTITION BY customer_id, ref, method ORDER BY emitted_at DESC, request_id DESC
       ) > 1 AS superseded
FROM tried
