SELECT *,
       CASE order_type WHEN 1 THEN 'Sola' WHEN 3 THEN 'Prepaid' WHEN 5 THEN 'Crew'
            ELSE 'Ekstra' END AS channel
FROM booking_lines
