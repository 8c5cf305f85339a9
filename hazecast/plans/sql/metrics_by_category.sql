-- uses: judged_forecasts, bands
SELECT
    model_family, horizon_h, band, count(*) AS n, avg(actual) AS mean_aqi,
    avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM judged_forecasts JOIN bands ON actual > above AND actual <= up_to
WHERE data_split = 'test' AND actual BETWEEN 0 AND 501
GROUP BY ALL
