WITH doubled AS (
    -- Doubling keeps the half steps around a single value whole.
    SELECT 2 * traffic_volume::HUGEINT AS volume FROM readings WHERE traffic_volume IS NOT NULL
), bins AS (
    SELECT
        unnest(range(1, 51))::INT AS bin_no,
        min(volume) - (min(volume) = max(volume))::INT AS lo,
        max(volume) + (min(volume) = max(volume))::INT AS hi
    FROM doubled
    HAVING count(*) > 0
)
SELECT
    bin_no,
    (lo + (bin_no - 1) * (hi - lo) / 50) / 2 AS bin_low,
    (lo + bin_no * (hi - lo) / 50) / 2 AS bin_high,
    count(volume) AS n_rows
FROM bins
LEFT JOIN doubled
    ON 50 * volume >= 50 * lo + (bin_no - 1) * (hi - lo)
    AND 50 * volume < 50 * lo + bin_no * (hi - lo) + (bin_no = 50)::INT
GROUP BY ALL
