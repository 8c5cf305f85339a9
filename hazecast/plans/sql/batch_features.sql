-- uses: feature_table
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '_\d+h$')),
    [*COLUMNS('^aqi_lag')] AS aqi_lag_1_3_6_12_24_48_72h,
    [*COLUMNS('^aqi_rolling')] AS aqi_rolling_3_6_24_48_72h,
    [*COLUMNS('^aqi_change')] AS aqi_change_1_3h,
    [*COLUMNS('^(pm25|pm10|no2|o3|co|so2)_lag')] AS pollutant_lag_1_3_6_24h,
    [*COLUMNS('^(temperature|humidity|precipitation|wind_speed|pressure|cloud_cover)_lag')] AS weather_lag_1_6_12_24h,
    [*COLUMNS('^(temperature|humidity|precipitation|wind_speed|pressure|cloud_cover)_change')] AS weather_change_1_6h,
    [*COLUMNS('^aqi_t_plus')] AS aqi_t_plus_1_6_12_24_48_72h,
    [*COLUMNS('^aqi_delta')] AS aqi_delta_1_6_12_24_48_72h
FROM feature_table
