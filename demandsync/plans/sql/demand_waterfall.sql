SELECT customer_id, service_date,
       coalesce(sum(quantity), 0)::BIGINT AS booked,
       coalesce(sum(quantity) FILTER (NOT kept), 0)::BIGINT AS dropped,
       coalesce(sum(demanded - quantity) FILTER (kept), 0)::BIGINT AS extras,
       coalesce(sum(demanded) FILTER (kept AND reject_reason IS NOT NULL), 0)::BIGINT AS rejected,
       (SELECT coalesce(sum(u.quantity), 0)::BIGINT
        FROM {unmatched_products} u
        WHERE u.customer_id = l.customer_id AND u.service_date = l.service_date) AS unmatched,
       (SELECT coalesce(sum(w.qty), 0)::BIGINT
        FROM {order_lines} w
        WHERE w.customer_id = l.customer_id AND w.service_date = l.service_date) AS ordered
FROM {ranked_lines} l
WHERE scenario = 'all'
GROUP BY customer_id, service_date
