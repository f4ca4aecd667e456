SELECT
    station_id, date_time, earlier.date_time AS prev_time, later.date_time AS next_time, temp_by_position,
    earlier.valid_temp + coalesce(
        rise * (epoch_us(date_time) - epoch_us(prev_time)) / (epoch_us(next_time) - epoch_us(prev_time)), 0
    ) AS temp_by_time
FROM {repaired_readings}
WHERE valid_temp IS NULL
