-- The congestion bands, each from its lower limit up to but excluding the upper one.
SELECT *
FROM (
    VALUES
        (1, 'Very Low Traffic', '-inf'::DOUBLE, 1000),
        (2, 'Low Traffic', 1000, 2500),
        (3, 'Moderate Traffic', 2500, 4000),
        (4, 'Heavy Traffic', 4000, 5500),
        (5, 'Severe Congestion', 5500, 'inf'::DOUBLE)
) AS limits(band_no, band, band_from, band_to)
