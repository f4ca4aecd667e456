SELECT
    station_id, model_name,
    count(*) FILTER (year(date_time) < 2018) AS val_pairs,
    sqrt(avg(pow(residual, 2)) FILTER (year(date_time) < 2018)) AS val_rmse,
    count(*) FILTER (year(date_time) >= 2018) AS test_pairs,
    sqrt(avg(pow(residual, 2)) FILTER (year(date_time) >= 2018)) AS test_rmse
FROM {forecast_residuals}
GROUP BY station_id, model_name
HAVING val_pairs > 0
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(val_rmse, 6), model_name) = 1
