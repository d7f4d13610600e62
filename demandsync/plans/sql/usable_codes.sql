-- The delivery codes that hold something other than Unicode white space.
SELECT DISTINCT delivery_code
FROM meal_types
WHERE regexp_matches(delivery_code, '[^\pZ\t\n\v\f\r\x85]')
