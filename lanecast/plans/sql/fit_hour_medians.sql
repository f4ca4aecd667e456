SELECT station_id, hour, feature, count(value) AS n_values, median(value) AS fill_value
FROM {history_values}
WHERE split = 'train'
GROUP BY ALL
