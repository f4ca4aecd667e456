-- The kept readings with the nearest valid temperature on each side, and the repair by position.
WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_id ORDER BY date_time) AS place,
        CASE WHEN temp <> 0 THEN temp END AS valid_temp
    FROM {dedup_by_severity}
), anchored AS (
    SELECT *, CASE WHEN valid_temp IS NOT NULL THEN struct_pack(place, date_time, valid_temp) END AS anchor FROM placed
), flanked AS (
    SELECT
        *,
        lag(anchor IGNORE NULLS) OVER series AS earlier,
        lead(anchor IGNORE NULLS) OVER series AS later
    FROM anchored
    WINDOW series AS (PARTITION BY station_id ORDER BY date_time)
)
SELECT
    *,
    later.valid_temp - earlier.valid_temp AS rise,
    coalesce(
        valid_temp,
        earlier.valid_temp + rise / (later.place - earlier.place) * (place - earlier.place),
        earlier.valid_temp
    ) AS temp_by_position
FROM flanked
