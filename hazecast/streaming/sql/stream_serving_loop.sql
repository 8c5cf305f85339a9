-- uses: clock_cells as known_cells, model_outputs
WITH vectors AS (
    SELECT city, ts, list(value ORDER BY slot) AS v
    FROM (
        SELECT city, ts, unnest(names) AS feature, unnest(range(len(names))) AS slot
        FROM (SELECT city, ts, (SELECT list(feature) FROM feature_names) AS names FROM on_time_rows)
    )
    LEFT JOIN known_cells USING (city, ts, feature) GROUP BY city, ts
), forecasts AS (
    SELECT city, ts, map(list(horizon_h), list(forecast)) AS by_horizon FROM model_outputs GROUP BY city, ts
)
SELECT
    ts, city, v[1] AS aqi, v[2] AS pm25, v[3] AS pm10, v[4] AS no2, v[5] AS o3, v[6] AS co, v[7] AS so2,
    v[8] AS temperature, v[9] AS humidity, v[10] AS precipitation, v[11] AS wind_speed, v[12] AS pressure,
    v[13] AS cloud_cover, v[14]::INT AS hour, v[15]::INT AS day, v[16]::INT AS month, v[17]::INT AS day_of_week,
    v[18]::INT AS is_weekend, v[19] AS hour_sin, v[20] AS hour_cos, v[21] AS month_sin, v[22] AS month_cos,
    v[23:29] AS aqi_lag_1_3_6_12_24_48_72h, v[30:34] AS aqi_rolling_3_6_24_48_72h, v[35:36] AS aqi_change_1_3h,
    v[37:60] AS pollutant_lag_1_3_6_24h, v[61:84] AS weather_lag_1_6_12_24h, v[85:96] AS weather_change_1_6h,
    [by_horizon[horizon] FOR horizon IN [1, 6, 12, 24, 48, 72]] AS forecast_1_6_12_24_48_72h
FROM vectors LEFT JOIN forecasts USING (city, ts)
