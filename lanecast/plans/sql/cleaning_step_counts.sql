WITH raw AS (
    SELECT
        station_id,
        sum(n_copies)::BIGINT AS n_raw,
        sum(if(date_time IS NULL, n_copies, 0))::BIGINT AS n_no_time,
        sum(if(date_time IS NULL, 0, n_copies - 1))::BIGINT AS n_exact_repeats
    FROM {dedup_exact_rows}
    GROUP BY ALL
)
SELECT
    station_id, n_raw, n_no_time, n_exact_repeats,
    n_raw - n_no_time - n_exact_repeats - count(date_time) AS n_outranked,
    count(date_time) AS n_clean,
    count(*) FILTER (temp = 0) AS n_temp_zero,
    count(temp_by_position) FILTER (valid_temp IS NULL) AS n_temp_repaired,
    count(date_time) FILTER (temp_by_position IS NULL) AS n_temp_left,
    count(*) FILTER (rain_1h > (SELECT cap FROM {fit_rain_cap} WHERE fit_on = 'all')) AS n_rain_capped,
    count(holiday) AS n_holiday
FROM raw LEFT JOIN {repaired_readings} USING (station_id)
GROUP BY station_id, n_raw, n_no_time, n_exact_repeats
