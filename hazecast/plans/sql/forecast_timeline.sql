-- uses: serve_forecasts
SELECT city, horizon_h, TIMESTAMP '2025-02-16 20:30' + to_hours(horizon_h) AS valid_at, aqi, band
FROM (
    SELECT city, 0 AS horizon_h, feature_value AS aqi FROM online_lookup WHERE feature = 'aqi'
    UNION ALL
    SELECT city, horizon_h, forecast FROM serve_forecasts
)
JOIN bands ON aqi > above AND aqi <= up_to
