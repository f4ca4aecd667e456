SELECT
    model_name, dimension, segment,
    count(*) AS n_pairs, avg(residual) AS bias, avg(abs(residual)) AS mae, sqrt(avg(pow(residual, 2))) AS rmse
FROM (
    SELECT
        model_name, residual,
        unnest(['rush', 'hour', 'month', 'weather']) AS dimension,
        unnest([
            if(is_rush_hour = 1, 'rush', 'off_peak'), strftime(date_time, '%H'), strftime(date_time, '%Y-%m'),
            coalesce(weather_main, '(none)')
        ]) AS segment
    FROM {forecast_residuals} JOIN {dedup_by_severity} USING (station_id, date_time) JOIN {calendar} USING (date_time)
)
GROUP BY ALL
