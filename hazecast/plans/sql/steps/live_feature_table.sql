-- Reads `live_rows`, which holds each city and time once.
SELECT
    ts, city, aqi, pm25, pm10, no2, o3, co, so2, nh3, temperature, humidity, precipitation, wind_speed, pressure, cloud_cover,
    hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
    (isodow(ts) - 1)::INT AS day_of_week, (isodow(ts) > 5)::INT AS is_weekend,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
    lag(aqi, 1) OVER w AS aqi_lag_1h, lag(aqi, 3) OVER w AS aqi_lag_3h, lag(aqi, 6) OVER w AS aqi_lag_6h,
    lag(aqi, 12) OVER w AS aqi_lag_12h, lag(aqi, 24) OVER w AS aqi_lag_24h, lag(aqi, 48) OVER w AS aqi_lag_48h,
    lag(aqi, 72) OVER w AS aqi_lag_72h,
    unless_first * avg(aqi) OVER (w ROWS 2 PRECEDING) AS aqi_rolling_3h,
    unless_first * avg(aqi) OVER (w ROWS 5 PRECEDING) AS aqi_rolling_6h,
    unless_first * avg(aqi) OVER (w ROWS 23 PRECEDING) AS aqi_rolling_24h,
    unless_first * avg(aqi) OVER (w ROWS 47 PRECEDING) AS aqi_rolling_48h,
    unless_first * avg(aqi) OVER (w ROWS 71 PRECEDING) AS aqi_rolling_72h,
    aqi - aqi_lag_1h AS aqi_change_1h, aqi - aqi_lag_3h AS aqi_change_3h,
    lag(pm25, 1) OVER w AS pm25_lag_1h, lag(pm25, 3) OVER w AS pm25_lag_3h,
    lag(pm10, 1) OVER w AS pm10_lag_1h, lag(pm10, 3) OVER w AS pm10_lag_3h,
    lag(no2, 1) OVER w AS no2_lag_1h, lag(no2, 3) OVER w AS no2_lag_3h,
    lag(o3, 1) OVER w AS o3_lag_1h, lag(o3, 3) OVER w AS o3_lag_3h,
    lag(co, 1) OVER w AS co_lag_1h, lag(co, 3) OVER w AS co_lag_3h,
    lag(so2, 1) OVER w AS so2_lag_1h, lag(so2, 3) OVER w AS so2_lag_3h,
    unless_first * avg(pm25) OVER (w ROWS 2 PRECEDING) AS pm25_rolling_3h,
    unless_first * avg(pm25) OVER (w ROWS 23 PRECEDING) AS pm25_rolling_24h,
    unless_first * avg(pm10) OVER (w ROWS 2 PRECEDING) AS pm10_rolling_3h,
    unless_first * avg(pm10) OVER (w ROWS 23 PRECEDING) AS pm10_rolling_24h,
    unless_first * avg(no2) OVER (w ROWS 2 PRECEDING) AS no2_rolling_3h,
    unless_first * avg(no2) OVER (w ROWS 23 PRECEDING) AS no2_rolling_24h,
    unless_first * avg(o3) OVER (w ROWS 2 PRECEDING) AS o3_rolling_3h,
    unless_first * avg(o3) OVER (w ROWS 23 PRECEDING) AS o3_rolling_24h,
    unless_first * avg(co) OVER (w ROWS 2 PRECEDING) AS co_rolling_3h,
    unless_first * avg(co) OVER (w ROWS 23 PRECEDING) AS co_rolling_24h,
    unless_first * avg(so2) OVER (w ROWS 2 PRECEDING) AS so2_rolling_3h,
    unless_first * avg(so2) OVER (w ROWS 23 PRECEDING) AS so2_rolling_24h,
    lag(temperature, 1) OVER w AS temperature_lag_1h, lag(temperature, 3) OVER w AS temperature_lag_3h,
    lag(temperature, 6) OVER w AS temperature_lag_6h, lag(temperature, 12) OVER w AS temperature_lag_12h,
    lag(temperature, 24) OVER w AS temperature_lag_24h,
    lag(humidity, 1) OVER w AS humidity_lag_1h, lag(humidity, 3) OVER w AS humidity_lag_3h,
    lag(humidity, 6) OVER w AS humidity_lag_6h, lag(humidity, 12) OVER w AS humidity_lag_12h,
    lag(humidity, 24) OVER w AS humidity_lag_24h,
    lag(precipitation, 1) OVER w AS precipitation_lag_1h, lag(precipitation, 3) OVER w AS precipitation_lag_3h,
    lag(precipitation, 6) OVER w AS precipitation_lag_6h, lag(precipitation, 12) OVER w AS precipitation_lag_12h,
    lag(precipitation, 24) OVER w AS precipitation_lag_24h,
    lag(wind_speed, 1) OVER w AS wind_speed_lag_1h, lag(wind_speed, 3) OVER w AS wind_speed_lag_3h,
    lag(wind_speed, 6) OVER w AS wind_speed_lag_6h, lag(wind_speed, 12) OVER w AS wind_speed_lag_12h,
    lag(wind_speed, 24) OVER w AS wind_speed_lag_24h,
    lag(pressure, 1) OVER w AS pressure_lag_1h, lag(pressure, 3) OVER w AS pressure_lag_3h,
    lag(pressure, 6) OVER w AS pressure_lag_6h, lag(pressure, 12) OVER w AS pressure_lag_12h,
    lag(pressure, 24) OVER w AS pressure_lag_24h,
    lag(cloud_cover, 1) OVER w AS cloud_cover_lag_1h, lag(cloud_cover, 3) OVER w AS cloud_cover_lag_3h,
    lag(cloud_cover, 6) OVER w AS cloud_cover_lag_6h, lag(cloud_cover, 12) OVER w AS cloud_cover_lag_12h,
    lag(cloud_cover, 24) OVER w AS cloud_cover_lag_24h,
    unless_first * avg(temperature) OVER (w ROWS 2 PRECEDING) AS temperature_rolling_3h,
    unless_first * avg(temperature) OVER (w ROWS 5 PRECEDING) AS temperature_rolling_6h,
    unless_first * avg(temperature) OVER (w ROWS 23 PRECEDING) AS temperature_rolling_24h,
    unless_first * avg(humidity) OVER (w ROWS 2 PRECEDING) AS humidity_rolling_3h,
    unless_first * avg(humidity) OVER (w ROWS 5 PRECEDING) AS humidity_rolling_6h,
    unless_first * avg(humidity) OVER (w ROWS 23 PRECEDING) AS humidity_rolling_24h,
    unless_first * avg(precipitation) OVER (w ROWS 2 PRECEDING) AS precipitation_rolling_3h,
    unless_first * avg(precipitation) OVER (w ROWS 5 PRECEDING) AS precipitation_rolling_6h,
    unless_first * avg(precipitation) OVER (w ROWS 23 PRECEDING) AS precipitation_rolling_24h,
    unless_first * avg(wind_speed) OVER (w ROWS 2 PRECEDING) AS wind_speed_rolling_3h,
    unless_first * avg(wind_speed) OVER (w ROWS 5 PRECEDING) AS wind_speed_rolling_6h,
    unless_first * avg(wind_speed) OVER (w ROWS 23 PRECEDING) AS wind_speed_rolling_24h,
    unless_first * avg(pressure) OVER (w ROWS 2 PRECEDING) AS pressure_rolling_3h,
    unless_first * avg(pressure) OVER (w ROWS 5 PRECEDING) AS pressure_rolling_6h,
    unless_first * avg(pressure) OVER (w ROWS 23 PRECEDING) AS pressure_rolling_24h,
    unless_first * avg(cloud_cover) OVER (w ROWS 2 PRECEDING) AS cloud_cover_rolling_3h,
    unless_first * avg(cloud_cover) OVER (w ROWS 5 PRECEDING) AS cloud_cover_rolling_6h,
    unless_first * avg(cloud_cover) OVER (w ROWS 23 PRECEDING) AS cloud_cover_rolling_24h,
    temperature - temperature_lag_1h AS temperature_change_1h,
    humidity - humidity_lag_1h AS humidity_change_1h,
    precipitation - precipitation_lag_1h AS precipitation_change_1h,
    wind_speed - wind_speed_lag_1h AS wind_speed_change_1h,
    pressure - pressure_lag_1h AS pressure_change_1h,
    cloud_cover - cloud_cover_lag_1h AS cloud_cover_change_1h
FROM (SELECT *, if(ts > min(ts) OVER (PARTITION BY city), 1, NULL) AS unless_first FROM live_rows)
WINDOW w AS (PARTITION BY city ORDER BY ts)
