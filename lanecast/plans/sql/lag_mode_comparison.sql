WITH placed AS (
    SELECT station_id, date_time, row_number() OVER (PARTITION BY station_id ORDER BY date_time) AS place
    FROM {dedup_by_severity}
)
SELECT
    own.station_id, lag_hours,
    count(*) AS n_rows,
    count(shifted.place) AS n_shifted,
    count(*) FILTER (shifted.place = timed.place) AS n_gap_aware,
    n_shifted - n_gap_aware AS n_wrong_hour,
    count(timed.place) AS n_exact_time
FROM (SELECT *, unnest([1, 24, 168]) AS lag_hours FROM placed) AS own
LEFT JOIN placed AS shifted ON shifted.station_id = own.station_id AND shifted.place = own.place - lag_hours
LEFT JOIN placed AS timed ON timed.station_id = own.station_id AND timed.date_time = own.date_time - to_hours(lag_hours)
GROUP BY own.station_id, lag_hours
