WITH calls AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM 429) OVER attempts AS episode,
           coalesce(lead(ok) OVER attempts, false) AS next_ok,
           if(regexp_full_match(retry_after, ' *\d{1,9} *'), try_cast(retry_after AS BIGINT), 1)
               AS wait
    FROM {write_calls}
    WINDOW attempts AS (PARTITION BY customer_id, ref, method ORDER BY received_at, response_id)
)
SELECT first(response_id ORDER BY received_at, response_id) AS first_response_id, customer_id, ref,
       method, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS attempts,
       sum(wait)::BIGINT AS wait_seconds, count(*) >= 6 AS exhausted, bool_or(next_ok) AS recovered
FROM calls
WHERE status = 429
GROUP BY customer_id, ref, method, episode
