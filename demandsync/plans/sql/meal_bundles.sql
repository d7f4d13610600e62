-- Sets grow one code at a time, and only frequent ones grow further.
WITH RECURSIVE loaded AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, service_date, flight_no) AS load_no,
           delivery_code
    FROM {meal_demand}
), sets AS (
    SELECT load_no, [delivery_code] AS members FROM loaded
    UNION ALL
    SELECT load_no, list_append(members, delivery_code)
    FROM sets JOIN loaded USING (load_no)
    WHERE delivery_code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, delivery_code)
        >= greatest(5, (SELECT max(load_no) / 200 FROM loaded))
)
SELECT array_to_string(members, '+') AS codes, len(members)::INT AS code_count,
       count(*) AS load_count, count(*) / (SELECT max(load_no) FROM loaded) AS support
FROM sets
WHERE len(members) > 1
GROUP BY members
