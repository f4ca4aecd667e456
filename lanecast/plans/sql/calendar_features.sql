SELECT
    *,
    dayname(date_time) AS day_name,
    CASE WHEN hour BETWEEN 6 AND 17 THEN 'day' WHEN hour BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS day_part
FROM {calendar}
WHERE date_time IN (SELECT date_time FROM readings)
