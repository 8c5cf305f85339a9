-- uses: batch_features
WITH matched AS (
    SELECT q.*, f.ts AS feature_ts, f.* EXCLUDE (city, ts)
    FROM (SELECT DISTINCT * FROM feature_requests) q
    ASOF LEFT JOIN (SELECT city, ts FROM batch_features) latest ON latest.city = q.city AND q.ts >= latest.ts
    LEFT JOIN batch_features f ON f.city = latest.city AND f.ts = latest.ts AND f.ts >= q.ts - INTERVAL 2 HOUR
)
SELECT
    request_id, city, ts, feature_ts,
    COLUMNS('^(aqi|pm25|pm10|no2|o3|co|so2|temperature|humidity|precipitation|wind_speed|pressure|cloud_cover)$')::FLOAT,
    hour, day, month, day_of_week, is_weekend, COLUMNS('_(sin|cos)$')::FLOAT,
    list_resize(coalesce(aqi_lag_1_3_6_12_24_48_72h, []), 7)::FLOAT[] AS aqi_lag_1_3_6_12_24_48_72h,
    list_resize(coalesce(aqi_rolling_3_6_24_48_72h, []), 5)::FLOAT[] AS aqi_rolling_3_6_24_48_72h,
    list_resize(coalesce(aqi_change_1_3h, []), 2)::FLOAT[] AS aqi_change_1_3h,
    list_resize(coalesce(pollutant_lag_1_3_6_24h, []), 24)::FLOAT[] AS pollutant_lag_1_3_6_24h,
    list_resize(coalesce(weather_lag_1_6_12_24h, []), 24)::FLOAT[] AS weather_lag_1_6_12_24h,
    list_resize(coalesce(weather_change_1_6h, []), 12)::FLOAT[] AS weather_change_1_6h,
    list_resize(if(feature_ts = ts, aqi_t_plus_1_6_12_24_48_72h, []), 6) AS aqi_t_plus_1_6_12_24_48_72h,
    list_resize(if(feature_ts = ts, aqi_delta_1_6_12_24_48_72h, []), 6) AS aqi_delta_1_6_12_24_48_72h
FROM matched
