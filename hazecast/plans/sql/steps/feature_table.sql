-- uses: repair_series
SELECT
    ts, * EXCLUDE (ts),
    hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
    (isodow(ts) - 1)::INT AS day_of_week, (isodow(ts) > 5)::INT AS is_weekend,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
    lag(aqi, 1) OVER w AS aqi_lag_1h, lag(aqi, 3) OVER w AS aqi_lag_3h, lag(aqi, 6) OVER w AS aqi_lag_6h,
    lag(aqi, 12) OVER w AS aqi_lag_12h, lag(aqi, 24) OVER w AS aqi_lag_24h, lag(aqi, 48) OVER w AS aqi_lag_48h,
    lag(aqi, 72) OVER w AS aqi_lag_72h,
    avg(aqi) OVER (w ROWS 2 PRECEDING) AS aqi_rolling_3h, avg(aqi) OVER (w ROWS 5 PRECEDING) AS aqi_rolling_6h,
    avg(aqi) OVER (w ROWS 23 PRECEDING) AS aqi_rolling_24h, avg(aqi) OVER (w ROWS 47 PRECEDING) AS aqi_rolling_48h,
    avg(aqi) OVER (w ROWS 71 PRECEDING) AS aqi_rolling_72h,
    aqi - lag(aqi, 1) OVER w AS aqi_change_1h, aqi - lag(aqi, 3) OVER w AS aqi_change_3h,
    lag(pm25, 1) OVER w AS pm25_lag_1h, lag(pm25, 3) OVER w AS pm25_lag_3h, lag(pm25, 6) OVER w AS pm25_lag_6h,
    lag(pm25, 24) OVER w AS pm25_lag_24h,
    lag(pm10, 1) OVER w AS pm10_lag_1h, lag(pm10, 3) OVER w AS pm10_lag_3h, lag(pm10, 6) OVER w AS pm10_lag_6h,
    lag(pm10, 24) OVER w AS pm10_lag_24h,
    lag(no2, 1) OVER w AS no2_lag_1h, lag(no2, 3) OVER w AS no2_lag_3h, lag(no2, 6) OVER w AS no2_lag_6h,
    lag(no2, 24) OVER w AS no2_lag_24h,
    lag(o3, 1) OVER w AS o3_lag_1h, lag(o3, 3) OVER w AS o3_lag_3h, lag(o3, 6) OVER w AS o3_lag_6h,
    lag(o3, 24) OVER w AS o3_lag_24h,
    lag(co, 1) OVER w AS co_lag_1h, lag(co, 3) OVER w AS co_lag_3h, lag(co, 6) OVER w AS co_lag_6h,
    lag(co, 24) OVER w AS co_lag_24h,
    lag(so2, 1) OVER w AS so2_lag_1h, lag(so2, 3) OVER w AS so2_lag_3h, lag(so2, 6) OVER w AS so2_lag_6h,
    lag(so2, 24) OVER w AS so2_lag_24h,
    lag(temperature, 1) OVER w AS temperature_lag_1h, lag(temperature, 6) OVER w AS temperature_lag_6h,
    lag(temperature, 12) OVER w AS temperature_lag_12h, lag(temperature, 24) OVER w AS temperature_lag_24h,
    lag(humidity, 1) OVER w AS humidity_lag_1h, lag(humidity, 6) OVER w AS humidity_lag_6h,
    lag(humidity, 12) OVER w AS humidity_lag_12h, lag(humidity, 24) OVER w AS humidity_lag_24h,
    lag(precipitation, 1) OVER w AS precipitation_lag_1h, lag(precipitation, 6) OVER w AS precipitation_lag_6h,
    lag(precipitation, 12) OVER w AS precipitation_lag_12h, lag(precipitation, 24) OVER w AS precipitation_lag_24h,
    lag(wind_speed, 1) OVER w AS wind_speed_lag_1h, lag(wind_speed, 6) OVER w AS wind_speed_lag_6h,
    lag(wind_speed, 12) OVER w AS wind_speed_lag_12h, lag(wind_speed, 24) OVER w AS wind_speed_lag_24h,
    lag(pressure, 1) OVER w AS pressure_lag_1h, lag(pressure, 6) OVER w AS pressure_lag_6h,
    lag(pressure, 12) OVER w AS pressure_lag_12h, lag(pressure, 24) OVER w AS pressure_lag_24h,
    lag(cloud_cover, 1) OVER w AS cloud_cover_lag_1h, lag(cloud_cover, 6) OVER w AS cloud_cover_lag_6h,
    lag(cloud_cover, 12) OVER w AS cloud_cover_lag_12h, lag(cloud_cover, 24) OVER w AS cloud_cover_lag_24h,
    temperature - temperature_lag_1h AS temperature_change_1h,
    temperature - temperature_lag_6h AS temperature_change_6h,
    humidity - humidity_lag_1h AS humidity_change_1h, humidity - humidity_lag_6h AS humidity_change_6h,
    precipitation - precipitation_lag_1h AS precipitation_change_1h,
    precipitation - precipitation_lag_6h AS precipitation_change_6h,
    wind_speed - wind_speed_lag_1h AS wind_speed_change_1h, wind_speed - wind_speed_lag_6h AS wind_speed_change_6h,
    pressure - pressure_lag_1h AS pressure_change_1h, pressure - pressure_lag_6h AS pressure_change_6h,
    cloud_cover - cloud_cover_lag_1h AS cloud_cover_change_1h,
    cloud_cover - cloud_cover_lag_6h AS cloud_cover_change_6h,
    lead(aqi, 1) OVER w AS aqi_t_plus_1h, lead(aqi, 6) OVER w AS aqi_t_plus_6h,
    lead(aqi, 12) OVER w AS aqi_t_plus_12h, lead(aqi, 24) OVER w AS aqi_t_plus_24h,
    lead(aqi, 48) OVER w AS aqi_t_plus_48h, lead(aqi, 72) OVER w AS aqi_t_plus_72h,
    aqi_t_plus_1h - aqi AS aqi_delta_1h, aqi_t_plus_6h - aqi AS aqi_delta_6h,
    aqi_t_plus_12h - aqi AS aqi_delta_12h, aqi_t_plus_24h - aqi AS aqi_delta_24h,
    aqi_t_plus_48h - aqi AS aqi_delta_48h, aqi_t_plus_72h - aqi AS aqi_delta_72h
FROM repair_series
WINDOW w AS (PARTITION BY city ORDER BY ts)
QUALIFY row_number() OVER w > 72
