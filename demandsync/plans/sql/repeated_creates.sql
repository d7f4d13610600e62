SELECT customer_id, ref, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS unconfirmed,
       min(received_at) AS first_sent_at, max(received_at) AS last_sent_at
FROM {write_calls}
WHERE method = 'POST' AND (ok OR status IS NULL OR status >= 500)
GROUP BY ALL
HAVING count(*) > 1
