SELECT
    station_id,
    min(date_time) AS start_time,
    max(date_time) AS end_time,
    count(*) AS n_hours,
    count(*) FILTER (traffic_volume >= 5500) AS severe_hours,
    max(traffic_volume) AS peak_volume,
    first(date_time ORDER BY traffic_volume DESC, date_time) AS peak_time
FROM (
    SELECT *, date_time - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY date_time)) AS run
    FROM {full_hours}
    WHERE traffic_volume >= 4000
)
GROUP BY station_id, run
