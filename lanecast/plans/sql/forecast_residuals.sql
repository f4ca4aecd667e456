SELECT
    model_name, station_id, date_time, forecast_id,
    traffic_volume AS y_true, prediction, traffic_volume - prediction AS residual
FROM forecast_log JOIN {dedup_by_severity} USING (station_id, date_time)
WHERE NOT isnan(prediction) AND traffic_volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, station_id, date_time ORDER BY issued_at DESC, forecast_id DESC) = 1
