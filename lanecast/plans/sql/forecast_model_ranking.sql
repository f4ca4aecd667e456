WITH scores AS (
    SELECT
        model_name,
        count(*) AS n_pairs,
        avg(abs(residual)) AS mae,
        sqrt(avg(pow(residual, 2))) AS rmse,
        1 - avg(pow(residual, 2)) / nullif(var_pop(y_true), 0) AS r2,
        mae / nullif(avg(y_true), 0) AS relative_mae
    FROM {forecast_residuals}
    WHERE year(date_time) >= 2018
    GROUP BY model_name
)
SELECT
    *,
    rmse - max(rmse) FILTER (model_name = 'rf') OVER () AS delta_rmse,
    row_number() OVER (ORDER BY rmse, model_name)::INT AS rmse_rank
FROM scores
