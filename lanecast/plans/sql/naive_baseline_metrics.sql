WITH forecasts AS (
    UNPIVOT {complete_rows} ON COLUMNS('traffic_(lag|roll)') INTO NAME forecaster VALUE forecast
), scores AS (
    SELECT
        split, forecaster,
        count(*) AS n_rows,
        avg(abs(traffic_volume - forecast)) AS mae,
        sqrt(avg(pow(traffic_volume - forecast, 2))) AS rmse,
        1 - avg(pow(traffic_volume - forecast, 2)) / nullif(var_pop(traffic_volume), 0) AS r2
    FROM forecasts
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY split ORDER BY rmse, forecaster)::INT AS rmse_rank FROM scores
