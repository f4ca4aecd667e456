SELECT
    model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY abs(residual) DESC, date_time, station_id)::INT AS miss_rank,
    station_id, date_time, y_true, prediction, residual, weather_main, (holiday IS NOT NULL)::INT AS is_holiday
FROM {forecast_residuals} JOIN {dedup_by_severity} USING (station_id, date_time)
QUALIFY miss_rank <= 20
