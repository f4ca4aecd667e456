-- The calendar fields of every time that is reported or asked about.
SELECT
    date_time,
    hour(date_time)::INT AS hour,
    (isodow(date_time) - 1)::INT AS day_of_week,
    month(date_time)::INT AS month,
    year(date_time)::INT AS year,
    round(sin(2 * pi() * hour / 24), 12) + 0 AS hour_sin,
    round(cos(2 * pi() * hour / 24), 12) + 0 AS hour_cos,
    round(sin(2 * pi() * day_of_week / 7), 12) + 0 AS dow_sin,
    round(cos(2 * pi() * day_of_week / 7), 12) + 0 AS dow_cos,
    round(sin(2 * pi() * (month - 1) / 12), 12) + 0 AS month_sin,
    round(cos(2 * pi() * (month - 1) / 12), 12) + 0 AS month_cos,
    (day_of_week >= 5)::INT AS is_weekend,
    (day_of_week < 5 AND hour IN (7, 8, 9, 16, 17, 18))::INT AS is_rush_hour
FROM (SELECT date_time FROM readings UNION SELECT target_date + to_hours(target_hour) FROM forecast_requests)
