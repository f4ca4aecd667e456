SELECT
    model_name, date_time::DATE AS forecast_day,
    count(*) AS n_pairs, avg(abs(residual)) AS mae, sqrt(avg(pow(residual, 2))) AS rmse
FROM {forecast_residuals}
GROUP BY ALL
