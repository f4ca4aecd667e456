WITH earlier AS (
    SELECT
        model_name, abs(residual) AS miss,
        10 * count(*) OVER (PARTITION BY model_name ORDER BY abs(residual))
            >= 9 * count(*) OVER (PARTITION BY model_name) AS covers_enough
    FROM {forecast_residuals}
    WHERE year(date_time) < 2018
), margins AS (
    SELECT model_name, count(*) AS fit_pairs, avg(miss) AS margin_mae, min(miss) FILTER (covers_enough) AS margin_90
    FROM earlier
    GROUP BY ALL
)
SELECT
    margins.*,
    count(residual) AS test_pairs,
    avg((abs(residual) <= margin_mae)::INT) AS coverage_mae,
    avg((abs(residual) <= margin_90)::INT) AS coverage_90
FROM margins LEFT JOIN (SELECT * FROM {forecast_residuals} WHERE year(date_time) >= 2018) USING (model_name)
GROUP BY ALL
