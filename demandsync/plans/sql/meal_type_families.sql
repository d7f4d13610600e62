WITH RECURSIVE links AS (
    SELECT a.meal_type_id AS relative, b.meal_type_id AS neighbour
    FROM meal_types a, meal_types b
    WHERE (a.delivery_code = b.delivery_code AND a.delivery_code IN (FROM {usable_codes}))
       OR nullif(lower(trim(a.meal_name, ' ')), '') = lower(trim(b.meal_name, ' '))
), relatives AS (
    SELECT meal_type_id, meal_type_id AS relative FROM meal_types
    UNION
    SELECT meal_type_id, neighbour FROM relatives JOIN links USING (relative)
)
SELECT r.meal_type_id, min(relative) AS family_id, count(*) AS family_size,
       sum(booked_meals)::BIGINT AS family_meals
FROM relatives r JOIN {booked_meal_types} b ON b.meal_type_id = r.relative
GROUP BY r.meal_type_id
