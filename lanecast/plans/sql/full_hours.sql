-- The cleaned volumes that lie on a full hour, with their calendar fields.
SELECT station_id, traffic_volume, days.*
FROM {dedup_by_severity} JOIN {calendar} AS days USING (date_time)
WHERE date_time = date_trunc('hour', date_time) AND traffic_volume IS NOT NULL
