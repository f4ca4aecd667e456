-- The readings with NaN and the missing-value texts as null.
SELECT * REPLACE (
    CASE WHEN holiday NOT IN ('', 'None', 'NA') THEN holiday END AS holiday,
    CASE WHEN NOT isnan(temp) THEN temp END AS temp,
    CASE WHEN NOT isnan(rain_1h) THEN rain_1h END AS rain_1h,
    CASE WHEN NOT isnan(snow_1h) THEN snow_1h END AS snow_1h,
    CASE WHEN weather_main NOT IN ('', 'None', 'NA') THEN weather_main END AS weather_main,
    CASE WHEN weather_description NOT IN ('', 'None', 'NA') THEN weather_description END AS weather_description
)
FROM readings
