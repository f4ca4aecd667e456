SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'accepted') AS n_accepted,
    n_lines - n_skipped - n_accepted AS n_rejected,
    min(date_time) AS first_time,
    max(date_time) AS last_time,
    try_cast(sum(traffic_volume) AS BIGINT) AS total_volume
FROM {parsed_lines} LEFT JOIN {ingest_csv_feed} USING (line_id)
GROUP BY file_name
