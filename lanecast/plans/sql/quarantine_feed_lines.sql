SELECT line_id, file_name, line_no, station_id, verdict AS reason, raw_line
FROM {parsed_lines}
WHERE verdict NOT IN ('skipped', 'accepted')
