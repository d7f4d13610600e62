SELECT date_trunc('hour', received_at) AS hour_start, method, count(*) AS calls,
       count(*) FILTER (ok) AS succeeded, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status BETWEEN 400 AND 499 AND status <> 429) AS rejected,
       calls - succeeded - rate_limited - rejected AS failed
FROM {write_calls}
GROUP BY hour_start, method
