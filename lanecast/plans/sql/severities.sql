-- The known weather kinds, from most to least severe.
SELECT
    unnest(['thunderstorm', 'snow', 'rain', 'drizzle', 'fog', 'mist', 'haze', 'smoke', 'squall', 'clouds', 'clear'])
        AS weather_main,
    unnest(range(11))::INT AS severity
