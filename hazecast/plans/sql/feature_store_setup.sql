-- uses: feature_cells
SELECT
    city, feature,
    CASE
        WHEN regexp_matches(feature, '^(aqi|pm25|pm10|no2|o3|co|so2)$') THEN 'aqi_features'
        WHEN regexp_matches(feature, '^aqi_') THEN 'aqi_lag_features'
        WHEN regexp_matches(feature, '^(pm25|pm10|no2|o3|co|so2)_') THEN 'pollutant_lag_features'
        WHEN regexp_matches(feature, '^(hour|day|month|is_weekend)') THEN 'time_features'
        WHEN regexp_matches(feature, '_\d+h$') THEN 'weather_lag_features'
        ELSE 'weather_features'
    END AS view_name,
    ts, value::FLOAT AS feature_value
FROM feature_cells
WHERE is_feature AND ts BETWEEN TIMESTAMP '2025-02-16 20:30' - INTERVAL 730 DAY AND TIMESTAMP '2025-02-16 20:30'
QUALIFY ts = max(ts) OVER (PARTITION BY city)
