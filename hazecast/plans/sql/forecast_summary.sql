-- uses: serve_forecasts
SELECT
    city, horizon_h, upper(model_family) AS model_family, n_features, test_rmse, test_r2, n_available,
    coalesce(test_r2 < 0, false) AS is_approximate, if(is_approximate AND n_available < 50, NULL, forecast) AS shown_forecast
FROM (SELECT city, count(*) AS n_available, unnest([1, 6, 12, 24, 48, 72]) AS horizon_h FROM online_lookup GROUP BY city)
LEFT JOIN (SELECT * FROM production_models WHERE n_features IS NOT NULL) USING (horizon_h)
LEFT JOIN serve_forecasts USING (city, horizon_h)
