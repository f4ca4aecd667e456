SELECT
    model_name, actual.band AS actual_band, predicted.band AS predicted_band,
    count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, actual.band) AS share
FROM {forecast_residuals}
JOIN {bands} AS actual ON y_true >= actual.band_from AND y_true < actual.band_to
JOIN {bands} AS predicted ON prediction >= predicted.band_from AND prediction < predicted.band_to
GROUP BY model_name, actual.band, predicted.band
